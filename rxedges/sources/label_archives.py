"""Label archives to label rows: one Python pass per archive, inside Spark tasks.

``label_files`` holds one row per archive (path, modification time, length and
the ZIP bytes). Junk names are filtered with a Spark expression before any
bytes reach Python; the remaining archives are decoded by ``mapInArrow`` in
small Arrow batches, so a task holds only a few archives at a time. One read
of an archive serves every section, the ingredient set and the code inventory.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxedges.functions.text import file_name, strip_markup
from rxedges.session import Workspace, session_conf, ship_code
from rxedges.sources import spl

DEFAULT_CODES = spl.DEFAULT_CODES

SECTION_TYPE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("found", T.BooleanType()),
    T.StructField("section_id", T.StringType()),
    T.StructField("code_system", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("plain_text", T.StringType()),
    T.StructField("pieces", T.ArrayType(T.StringType())),
])

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("xml_member", T.StringType()),
    T.StructField("xml", T.StringType()),
    T.StructField("set_id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("effective_date", T.StringType()),
    T.StructField("ingredients", T.ArrayType(T.StringType())),
    T.StructField("sections", T.ArrayType(SECTION_TYPE)),
    T.StructField("codes", T.ArrayType(T.StringType())),
])

_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("status", pa.string()), ("xml_member", pa.string()),
    ("xml", pa.string()), ("set_id", pa.string()), ("version", pa.int64()),
    ("effective_date", pa.string()), ("ingredients", pa.list_(pa.string())),
    ("sections", pa.list_(pa.struct([
        ("code", pa.string()), ("found", pa.bool_()), ("section_id", pa.string()),
        ("code_system", pa.string()), ("display_name", pa.string()), ("title", pa.string()),
        ("text", pa.string()), ("plain_text", pa.string()), ("pieces", pa.list_(pa.string())),
    ]))),
    ("codes", pa.list_(pa.string())),
])

# Archives per Arrow batch sent to Python; archives can be megabytes each.
ARCHIVES_PER_BATCH = "64"


def is_junk(path: Column | str) -> Column:
    """Names that are not label archives: AppleDouble and Office lock files, non-ZIPs."""
    name = file_name(path)
    return name.startswith("._") | name.startswith("~$") | ~name.endswith(".zip")


def _decode_batches(batches, codes, keep_xml, keep_pieces):
    columns = [f.name for f in _ARROW_SCHEMA]
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        rows = {c: [] for c in columns}
        for path, content in zip(paths, contents):
            parsed = spl.read_label(content or b"", codes, keep_xml, keep_pieces)
            parsed["path"] = path
            for c in columns:
                rows[c].append(parsed[c])
        yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)


def _archives(label_files: DataFrame) -> DataFrame:
    """(path, content) of the files that are no junk, spread over all cores."""
    kept = label_files.where(~is_junk("path")).select("path", "content")
    ship_code(label_files.sparkSession)
    cores = kept.sparkSession.sparkContext.defaultParallelism
    if kept.rdd.getNumPartitions() < cores:
        # A few large input files give fewer scan tasks than cores; spread the
        # decoding over all of them. Inputs with many splits are left as they are.
        kept = kept.repartition(cores)
    return kept


def decode_archives(label_files: DataFrame, codes=DEFAULT_CODES, keep_xml: bool = False,
                    keep_pieces: bool = False) -> DataFrame:
    """One row per non-junk archive with status, chosen member and parsed fields.

    Lazy; ``write_parsed`` runs it with small Arrow batches and writes it once.
    """
    return _archives(label_files).mapInArrow(
        partial(_decode_batches, codes=tuple(codes), keep_xml=keep_xml, keep_pieces=keep_pieces), PARSED_SCHEMA)


def write_parsed(ws: Workspace, label_files: DataFrame, codes=DEFAULT_CODES,
                 keep_xml: bool = False, name: str = "parsed_labels", keep_pieces: bool = False) -> DataFrame:
    """Decode every archive once and write the result; returns a scan of it."""
    if ws.has(name):
        return ws.get(name)
    with session_conf(ws.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": ARCHIVES_PER_BATCH}):
        return ws.write(decode_archives(label_files, codes, keep_xml, keep_pieces), name)


def _section_batches(batches):
    schema = pa.schema([("path", pa.string()), ("section_no", pa.int32()), ("depth", pa.int32()),
                        ("code", pa.string()), ("title", pa.string()), ("text", pa.string())])
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            rows = [{"path": path, **section} for section in spl.read_sections(content.as_py() or b"")]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def write_full_text(ws: Workspace, label_files: DataFrame) -> DataFrame:
    """Every section of every readable label as plain text, in document order; written.

    '&', '<' and '>' stay escaped. A missing title is null, a missing text empty.
    """
    sections = _archives(label_files).mapInArrow(
        _section_batches, "path string, section_no int, depth int, code string, title string, text string")
    plain = sections.withColumns({"title": strip_markup("title"), "text": F.coalesce(strip_markup("text"), F.lit(""))})
    with session_conf(ws.spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": ARCHIVES_PER_BATCH}):
        return ws.write(plain, "label_full_text")


def read_label_folder(spark, folder: str) -> DataFrame:
    """Every file below ``folder`` (recursively) as label_files rows: path, modification_time, length, content.

    Paths are made relative to ``folder`` so that folder names (such as prescription_1) stay readable.
    Spark's file listing hides names starting with '.' or '_', so AppleDouble files never appear.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    root = folder.rstrip("/") + "/"
    rel = F.regexp_replace("path", "^.*?\\Q" + root.split("://")[-1] + "\\E", "")
    return files.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content")


def archive_scan(parsed: DataFrame) -> DataFrame:
    """path, status, xml_member, xml: the archive scan result."""
    return parsed.select("path", "status", "xml_member", "xml")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Archives that could not be read as a label, with the reason."""
    return parsed.where(F.col("status") != "ok").select("path", "status", "xml_member")


def _section_text(code: str) -> Column:
    match = F.filter("sections", lambda s: s["code"] == code)
    first = F.try_element_at(match, F.lit(1))
    return F.when(first["found"], first["text"])


def label_rows(parsed: DataFrame) -> DataFrame:
    """One row per readable label: ids, ingredient set and the three section texts."""
    return parsed.where(F.col("status") == "ok").select(
        "path", "set_id", "version", "effective_date", "ingredients",
        _section_text(spl.INDICATIONS).alias("indications_text"),
        _section_text(spl.USAGE).alias("usage_text"),
        _section_text(spl.CONTRAINDICATIONS).alias("contraindications_text"),
    )


def section_rows(parsed: DataFrame, codes=DEFAULT_CODES) -> DataFrame:
    """One row per (readable label, code) with the matched section's fields."""
    wanted = F.array(*[F.lit(c) for c in codes])
    return (
        parsed.where(F.col("status") == "ok")
        .select("path", F.explode("sections").alias("s"))
        .where(F.array_contains(wanted, F.col("s.code")))
        .select(
            "path", F.col("s.code").alias("code"),
            *[F.when(F.col("s.found"), F.col(f"s.{c}")).alias(c)
              for c in ("section_id", "code_system", "display_name", "title", "text", "plain_text")],
        )
    )


def code_inventory(parsed: DataFrame) -> DataFrame:
    """Per code value: labels using it and total occurrences."""
    uses = F.transform("codes", lambda c: F.struct(c.alias("code"), F.lit(1).alias("use"), F.lit(0).alias("label")))
    labels = F.transform(F.array_distinct("codes"), lambda c: F.struct(c.alias("code"), F.lit(0).alias("use"),
                                                                       F.lit(1).alias("label")))
    rows = parsed.where(F.col("status") == "ok").select(F.explode(F.concat(uses, labels)).alias("c"))
    return rows.groupBy("c.code").agg(F.sum("c.label").alias("labels"), F.sum("c.use").alias("occurrences"))
