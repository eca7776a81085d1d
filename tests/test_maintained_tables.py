"""Published tables, exports and model replies over several runs."""

import os
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rxedges.operators import enrich as EN
from rxedges.operators import linking as LK
from rxedges.operators import replies as R
from rxedges.operators import reports as RP
from rxedges.plans import queries as Q
from rxedges.session import PublishedTables
from rxedges.sources.delimited import read_tsv, write_tsv
from rxedges.sources.spl import read_label


def rows(df):
    return sorted(map(str, df.collect()))


def test_replacing_a_table_keeps_earlier_frames_readable(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    assert tables.latest("numbers") is None
    first = tables.replace(spark.range(3), "numbers")
    second = tables.replace(spark.range(5), "numbers")
    assert (first.count(), second.count(), tables.latest("numbers").count()) == (3, 5, 5)
    assert PublishedTables(spark, str(tmp_path / "other")).latest("numbers") is None


def test_second_runs_merge_resume_and_overwrite(spark, small_dir):
    published = PublishedTables(spark, small_dir)
    for job, table in ((Q.label_latest_versions, "current_labels"), (Q.signed_edge_export, "signed_edges")):
        first = job(spark, small_dir)
        before = rows(first)
        assert rows(job(spark, small_dir)) == before == rows(first)
        assert published.latest(table).count() == len(before)
    assert rows(Q.label_ingest_stream(spark, small_dir)) == rows(Q.label_ingest_stream(spark, small_dir))


def test_written_text_keeps_outer_spaces(spark, tmp_path):
    frame = spark.createDataFrame([("  padded ", " "), ("x", None)], "name string, other string")
    written = write_tsv(frame, str(tmp_path / "names"))
    assert rows(read_tsv(spark, str(tmp_path / "names"), written.columns)) == rows(written)


def test_short_lists_have_no_evaluation_sample(spark, small_dir):
    with pytest.raises(Exception, match="100"):
        Q.publish_and_assess(spark, small_dir).collect()


def test_one_failing_request_costs_one_row(spark, tmp_path):
    def client(batch):
        if batch["input_text"].eq("bad").any():
            raise RuntimeError("refused")
        return pd.DataFrame({"request_key": batch["request_key"], "reply": batch["input_text"], "status": "ok"})

    asked = spark.createDataFrame([(str(k), "bad" if k == 4 else f"text {k}") for k in range(10)], "subject string, input_text string")
    requests = EN.render_requests(asked, "indication_list", "input_text", "made-up model")
    got = EN.enrich(requests, str(tmp_path / "store"), EN.PandasBackend(client, partitions=1)).collect()
    assert {r.subject for r in got if r.reply is None} == {"4"}


def test_only_a_missing_reply_store_counts_as_empty(spark, tmp_path):
    assert EN.stored_replies(spark, str(tmp_path / "none")).count() == 0
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception) as error:
        EN.stored_replies(spark, str(tmp_path / "damaged")).count()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_reply_with_text_after_the_array_is_unparsed(spark):
    # Made-up model replies.
    array = '[{"drug": "A", "disease": "B", "context": [{"stage": "late"}]}]'
    current = spark.createDataFrame([("1", array), ("2", array + " Hope this helps"), ("3", array + " [1]"), ("4", array[:-4])],
                                    "subject string, reply string").withColumn("task", F.lit("indication_context"))
    status = {r.subject: r.status for r in R.indication_context(current).collect()}
    assert status == {"1": "ok", "2": "unparsed", "3": "unparsed", "4": "unparsed"}


def test_repaired_names_enter_the_link_table(spark):
    columns = "concept_type string, name string, status string, hit_id string, hit_label string, canonical_id string, canonical_label string"
    links = spark.createDataFrame([("disease", "a", "ok", "1", "A", "1", "A"), ("disease", "b", "no_match", None, None, None, None)], columns)
    repairs = spark.createDataFrame([("disease", "b", "2", "3", "B")],
                                    "concept_type string, name string, hit_id string, canonical_id string, canonical_label string")
    patched = {r.name: (r.status, r.hit_id, r.canonical_id) for r in LK.patched_links(links, repairs).collect()}
    assert patched == {"a": ("ok", "1", "1"), "b": ("ok", "2", "3")}


def test_link_status_shares(spark):
    mentions = spark.createDataFrame([("FDA", "indication", "d", "x")] * 3 + [("FDA", "indication", "d", "y")],
                                     "source string, polarity string, drug_name string, disease_name string")
    links = spark.createDataFrame([("drug", "d", "ok"), ("disease", "x", "ok"), ("disease", "y", "no_match")],
                                  "concept_type string, name string, status string")
    got = {(r.drug_status, r.disease_status): (r.mentions, r.share) for r in RP.link_status_by_source(mentions, links).collect()}
    assert got == {("ok", "ok"): (3, 0.75), ("ok", "no_match"): (1, 0.25)}


def test_version_number_beyond_a_long_is_null():
    import io
    import zipfile

    # A made-up label.
    xml = ('<document xmlns="urn:hl7-org:v3"><setId root="s"/><versionNumber value="99999999999999999999"/></document>')
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as file:
        file.writestr("label.xml", xml)
    row = read_label(archive.getvalue())
    assert (row["status"], row["set_id"], row["version"]) == ("ok", "s", None)


def test_next_application_finds_published_tables(tmp_path):
    script = (
        "from pyspark.sql import SparkSession\n"
        "from rxedges.session import PublishedTables\n"
        "spark = (SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')\n"
        f"         .config('spark.checkpoint.dir', {str(tmp_path / 'shared')!r}).getOrCreate())\n"
        "tables = PublishedTables(spark, '/some/tables')\n"
        "before = tables.latest('numbers')\n"
        "print('rows', before.count() if before else None)\n"
        "tables.replace(spark.range(4), 'numbers')\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = [subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=repo,
                           env=os.environ | {"PYTHONPATH": repo}, check=True).stdout for _ in range(2)]
    assert [s.strip().splitlines()[-1] for s in said] == ["rows None", "rows 4"]
