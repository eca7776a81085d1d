"""Where jobs write their tables.

Jobs write their outputs (label table, linked lists, reports) below a shared
folder. The folder comes from the session: ``spark.rxedges.output.dir`` when
set, otherwise a ``rxedges`` folder inside the checkpoint directory that the
cluster configures with ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so concurrent runs never overwrite each other and nothing written
by an earlier run is ever removed.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.rxedges.output.dir"
PUBLISHED_DIR_CONF = "spark.rxedges.published.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint directory of the session.

    On a cluster it must be configured (``spark.checkpoint.dir``, a shared
    folder); a cluster session without one is refused. A local-mode session,
    whose only machine is the driver, gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxedges-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
        "(for example an object-store prefix) before running rxedges jobs"
    )


def output_root(spark: SparkSession) -> str:
    """The folder below which all runs write; the same for every application with the same settings."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # Spark gives each application a folder of its own inside the configured one.
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/rxedges"


class Workspace:
    """A run folder for written tables plus a memo of tables already written.

    ``stage(name, build)`` writes ``build()`` once as Parquet and hands back a
    fresh scan of the written files. Reading back cuts the lineage, so a lost
    executor recomputes from the written table instead of from raw archives,
    and a table used by several later steps is computed once.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
            root = f"{output_root(spark)}/run-{stamp}-{uuid.uuid4().hex[:8]}"
        self.root = root.rstrip("/")
        self._written: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
        target = self.path(name)
        df.write.mode(mode).parquet(target)
        out = self.spark.read.parquet(target)
        self._written[name] = out
        return out

    def stage(self, name: str, build) -> DataFrame:
        if name not in self._written:
            self.write(build(), name)
        return self._written[name]

    def has(self, name: str) -> bool:
        return name in self._written

    def get(self, name: str) -> DataFrame:
        return self._written[name]


class PublishedTables:
    """Tables that one run after another keeps up to date, apart for each data folder.

    They lie below ``spark.rxedges.published.dir`` if set, else below the output
    root, where later applications find them. Replacing a table writes a new version beside the old one, and
    readers take the newest complete version. So a DataFrame over an earlier
    version stays readable, and a run that fails leaves the table as it was. Of two runs that
    replace a table at once, neither harms the other's files; one of the two versions is then the newest.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        root = spark.conf.get(PUBLISHED_DIR_CONF, None) or output_root(spark) + "/published"
        self.root = f"{root.rstrip('/')}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path
        folder = hadoop(self.path(name))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [s.getPath() for s in files.listStatus(folder)]
        return sorted(p.getName() for p in found if p.getName()[:8].isdigit() and files.exists(hadoop(p, "_SUCCESS")))

    def latest(self, name: str) -> DataFrame | None:
        """The newest version of the table; None if it was never published."""
        versions = self._versions(name)
        return self.spark.read.parquet(f"{self.path(name)}/{versions[-1]}") if versions else None

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Publish ``df`` as the table's new content and hand back a scan of it."""
        number = int((self._versions(name) or ["0"])[-1][:8]) + 1
        target = f"{self.path(name)}/{number:08d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(target)
        return self.spark.read.parquet(target)


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Temporarily set SQL confs around an action (restored afterwards)."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def ship_code(spark: SparkSession) -> None:
    """Make the rxedges package importable by Python workers of this session.

    Installed packages need nothing; this covers running from a source
    checkout, the way ``--py-files`` would. The package is zipped once per
    SparkContext and added with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_rxedges_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        sc._rxedges_shipped = True
        return
    target = os.path.join(tempfile.mkdtemp(prefix="rxedges-code-"), "rxedges.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    sc._rxedges_shipped = True
