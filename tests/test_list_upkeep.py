"""Lists maintained from streams against full rebuilds, while rows arrive in parts, late and twice."""

import os

import pytest

import plain
from rxedges.plans import queries as Q
from rxedges.session import PUBLISHED_DIR_CONF
from rxedges.sources.tables import Tables
from rxedges.streaming.lists import update_lists


def rebuilt(folder):
    """Pair and sign to labels and number of passages."""
    found = {}
    for sign, polarity, rows in ((True, "indication", plain.indication_list(folder)), (False, "contraindication", plain.contraindication_list(folder))):
        for r in rows.itertuples():
            found[r.drug_id, r.disease_id, sign] = (r.drug_label, r.disease_label)
    return found


def as_dict(frame):
    return {(r.drug_id, r.disease_id, r.indication): (r.drug_label, r.disease_label) for r in frame.collect()}


def test_rows_in_parts_late_and_twice(spark, small_dir, tmp_path):
    data, root = tmp_path / "tables", str(tmp_path / "lists")
    streamed = ("label_files", "model_replies")
    data.mkdir()
    for name in os.listdir(small_dir):
        if name.split(".")[0] not in streamed:
            (data / name).symlink_to(os.path.join(small_dir, name))
    # The later parts come first, and one part comes twice.
    parts = {name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).toPandas() for name in streamed}
    for step, share in enumerate([2, 0, 2, 1]):
        for name, table in parts.items():
            (data / f"{name}.parquet").mkdir(exist_ok=True)
            spark.createDataFrame(table.iloc[share::3], spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).schema).coalesce(
                1).write.mode("append").parquet(str(data / f"{name}.parquet"))
        if step in (1, 3):
            got = update_lists(spark, Tables(spark, str(data)), str(data / "label_files.parquet"), str(data / "model_replies.parquet"), root,
                               files_per_batch=1)
            want = rebuilt(str(data))
            assert as_dict(got) == want and len(want) > 20
    written = len(os.listdir(os.path.join(root, "pairs")))
    again = update_lists(spark, Tables(spark, str(data)), str(data / "label_files.parquet"), str(data / "model_replies.parquet"), root)
    assert as_dict(again) == want and len(os.listdir(os.path.join(root, "pairs"))) == written


def test_counts_equal_those_of_the_batch_job(spark, medium_dir, tmp_path):
    spark.conf.set(PUBLISHED_DIR_CONF, str(tmp_path))
    try:
        got = {(r.drug_id, r.disease_id, r.indication): (r.drug_label, r.disease_label, r.passages) for r in Q.list_upkeep_stream(spark, medium_dir).collect()}
    finally:
        spark.conf.unset(PUBLISHED_DIR_CONF)
    p = Q.Pipeline(spark, medium_dir)
    want = {}
    for sign, rows, mentions in ((True, p.indication_list, p.surviving_indication_mentions),
                                 (False, p.contraindication_list, p.linked_contraindication_mentions.where("drug_id is not null and disease_id is not null"))):
        passages = {(r.drug_id, r.disease_id): r["n"] for r in mentions.selectExpr(
            "drug_id", "disease_id", "source" if sign else "'FDA' source", "passage_key").distinct().groupBy("drug_id", "disease_id").count()
            .withColumnRenamed("count", "n").collect()}
        want |= {(r.drug_id, r.disease_id, sign): (r.drug_label, r.disease_label, passages[r.drug_id, r.disease_id]) for r in rows.collect()}
    assert got == want
