"""Stream jobs read a table that is a folder of several files as they read a single file."""

import os

import pytest

from rxedges.plans import queries as Q
from rxedges.session import PUBLISHED_DIR_CONF


@pytest.mark.parametrize("job", ["label_arrivals_daily", "label_ingest_stream", "list_upkeep_stream", "reply_stream_current"])
def test_table_of_several_files(spark, small_dir, tmp_path, job):
    data = tmp_path / "tables"
    data.mkdir()
    for name in os.listdir(small_dir):
        if name in ("label_files.parquet", "model_replies.parquet"):
            spark.read.parquet(os.path.join(small_dir, name)).repartition(3).write.parquet(str(data / name))
        else:
            (data / name).symlink_to(os.path.join(small_dir, name))
    spark.conf.set(PUBLISHED_DIR_CONF, str(tmp_path / "published"))
    try:
        parts, whole = ([r.asDict() for r in getattr(Q, job)(spark, folder).collect()] for folder in (str(data), small_dir))
    finally:
        spark.conf.unset(PUBLISHED_DIR_CONF)
    assert len(parts) > 20 and sorted(map(str, parts)) == sorted(map(str, whole))
