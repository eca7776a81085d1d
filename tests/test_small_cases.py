"""Hand-derived small cases for boundaries and odd rows."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from rxedges.functions.text import clean_item
from rxedges.operators import edges as E
from rxedges.operators import mentions as M
from rxedges.operators import ontology as O
from rxedges.operators import replies as R
from rxedges.operators import reports as RP
from rxedges.sources import label_archives as LA

# A made-up label for the tests, not a real product.
LABEL = """<document xmlns="urn:hl7-org:v3">
  <activeMoiety><activeMoiety><name>Alphazol</name></activeMoiety></activeMoiety>
  <activeMoiety><activeMoiety><name>alphazol</name></activeMoiety></activeMoiety>
  <setId root="set-1"/><versionNumber value="3"/>
  <section ID="s1">
    <code code="34067-9" codeSystem="2.16.840.1.113883.6.1" displayName="INDICATIONS"/>
    <title>Uses</title>
    <text><paragraph>Treats asthma.</paragraph><paragraph>Also gout &amp; flu.</paragraph></text>
    <component><section><code code="42229-5"/><text>Not read.</text></section></component>
  </section>
</document>"""


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    # Made up for the test: good, truncated, empty, malformed and junk archives.
    rows = [
        ("d/p1/a.zip", zipped([("img.jpg", b"x"), ("a.xml", LABEL)])),
        ("d/p1/two.zip", zipped([("first.xml", "<broken"), ("last.xml", LABEL)])),
        ("d/p1/bad.zip", b"PK\x03\x04 truncated"),
        ("d/p1/empty.zip", zipped([("readme.txt", b"no label")])),
        ("d/p1/malformed.zip", zipped([("m.xml", "<document><a></document>")])),
        ("d/p1/._a.zip", b"junk"),
        ("d/p1/~$lock.zip", b"junk"),
        ("d/p1/notes.txt", b"junk"),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_archive_statuses(archives):
    got = {r.path: (r.status, r.xml_member) for r in LA.decode_archives(archives).collect()}
    assert got == {
        "d/p1/a.zip": ("ok", "a.xml"),
        "d/p1/two.zip": ("ok", "last.xml"),
        "d/p1/bad.zip": ("bad_archive", None),
        "d/p1/empty.zip": ("no_xml", None),
        "d/p1/malformed.zip": ("bad_xml", "m.xml"),
    }


def test_label_sections_and_texts(archives):
    parsed = LA.decode_archives(archives.where(F.col("path") == "d/p1/a.zip"))
    lab = LA.label_rows(parsed).first()
    assert lab.ingredients == ["ALPHAZOL"]
    assert lab.indications_text == "Treats asthma. Also gout & flu."
    assert lab.contraindications_text is None
    assert (lab.set_id, lab.version) == ("set-1", 3)
    sec = {r.code: r for r in LA.section_rows(parsed).collect()}
    assert sec["34067-9"].section_id == "s1" and sec["34067-9"].title == "Uses"
    assert sec["34067-9"].plain_text == "Treats asthma.Also gout & flu."
    assert sec["34070-3"].text is None and sec["34070-3"].section_id is None
    codes = {r.code: (r.labels, r.occurrences) for r in LA.code_inventory(parsed).collect()}
    assert codes == {"34067-9": (1, 1), "42229-5": (1, 1)}


def test_pipe_list_items(spark):
    replies = spark.createDataFrame(
        [("a", "Asthma| COPD|"), ("b", "Gout|None"), ("c", " None\n"), ("d", None), ("e", "LLM EXTRACTION ERROR")],
        "k string, reply string")
    got = sorted((r.k, r.item_no, r.raw_item) for r in M.explode_pipe_list(replies).collect())
    assert got == [("a", 1, "Asthma"), ("a", 2, " COPD"), ("b", 1, "Gout")]


def test_cleaning_keeps_padding(spark):
    df = spark.createDataFrame([("Sjögren's Type-2 ",), ("{'A', 'B'}",), (" None",), ("???",)], "s string")
    assert [r[0] for r in df.select(clean_item("s")).collect()] == ["sjgrens type2 ", "a b", " none", ""]


def test_bracket_list(spark):
    cur = spark.createDataFrame(
        [("indication_list", "FDA", "x", "['Flu (preventative)', 'Diabetes, type 2']"),
         ("indication_list", "FDA", "y", " ['None'] "), ("indication_list", "FDA", "z", "[]")],
        "task string, source string, subject string, reply string")
    got = sorted((r.subject, r.item_no, r.item) for r in R.explode_bracket_list(cur).collect())
    assert got == [("x", 1, "FLU"), ("x", 2, "DIABETES"), ("x", 3, "TYPE 2"), ("z", 1, "")]


def test_tags_parse(spark):
    df = spark.createDataFrame([(" true\n",), ("FALSE",), ("maybe",), (None,)], "r string")
    assert [r[0] for r in df.select(R.parse_tag("r")).collect()] == [True, False, None, None]


def test_indication_context_unpacking(spark):
    # Made-up model replies for the test, one fenced, one cut short, one not an array.
    cur = spark.createDataFrame([
        ("s1", '```json\n[{"drug": "A", "disease": "b", "context": [{"stage": "late", "patient_type": "adult"}]},'
               ' {"drug": "A", "disease": "c", "context": []}]\n```'),
        ("s2", '[{"drug": "A", "disease": "b", "context": [{"stage": "la'),
        ("s3", '{"drug": "A"}'),
    ], "subject string, reply string").withColumn("task", F.lit("indication_context"))
    got = sorted((r.subject, r.status, r.entry_no, r.context_no, r.context_key, r.context_value)
                 for r in R.indication_context(cur).collect())
    assert got == sorted([
        ("s1", "ok", 1, 1, "stage", "late"), ("s1", "ok", 1, 1, "patient_type", "adult"),
        ("s1", "ok", 2, None, None, None), ("s2", "unparsed", None, None, None, None),
        ("s3", "unparsed", None, None, None, None),
    ], key=str)


def hierarchy(spark, pairs):
    return spark.createDataFrame(pairs, "parent string, child string")


def below(spark, pairs, limit=99):
    return O.closure(O.expandable_edges(hierarchy(spark, pairs), limit))


GRAPH = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("C", "E"), ("C", "F")]


def list_of(spark, pairs):
    return spark.createDataFrame([(d, d, s, s) for d, s in pairs],
                                 "drug_id string, drug_label string, disease_id string, disease_label string")


def nodes(spark):
    return spark.createDataFrame([(n, n.lower(), "biolink:Disease") for n in "ABCDEF"],
                                 "id string, name string, category string")


def inferred(df):
    return sorted((r.disease_id, r.inferred) for r in df.collect())


def test_downfill_no_limit(spark):
    out = O.downfill(list_of(spark, [("x", "A")]), below(spark, GRAPH), nodes(spark))
    assert inferred(out) == [("A", False), ("B", True), ("C", True), ("D", True), ("E", True), ("F", True)]
    assert {r.disease_label for r in out.collect()} == {"A", "b", "c", "d", "e", "f"}


def test_downfill_gate_two(spark):
    out = O.downfill(list_of(spark, [("x", "A")]), below(spark, GRAPH, 2), nodes(spark))
    assert inferred(out) == [("A", False), ("B", True), ("C", True), ("D", True)]
    out = O.downfill(list_of(spark, [("x", "C")]), below(spark, GRAPH, 2), nodes(spark))
    assert inferred(out) == [("C", False)]


def test_downfill_asserted_row_wins_and_cycles_end(spark):
    out = O.downfill(list_of(spark, [("x", "A"), ("x", "D")]), below(spark, GRAPH + [("D", "A")]), nodes(spark))
    assert inferred(out) == [("A", False), ("B", True), ("C", True), ("D", False), ("E", True), ("F", True)]


def test_downfill_unknown_seed_unchanged(spark):
    out = O.downfill(list_of(spark, [("x", "Z")]), below(spark, GRAPH), nodes(spark))
    assert inferred(out) == [("Z", False)]


def test_downfill_hub_gate(spark):
    leaves = [("H", f"L{i:03d}") for i in range(100)] + [("G", f"M{i:03d}") for i in range(99)]
    out = O.downfill(list_of(spark, [("x", "H"), ("y", "G")]), below(spark, leaves), nodes(spark))
    counts = {r.drug_id: r["count"] for r in out.where("inferred").groupBy("drug_id").count().collect()}
    assert counts == {"y": 99}


def test_downfill_with_path_rows(spark):
    out = O.downfill_with_path(list_of(spark, [("x", "A")]), hierarchy(spark, GRAPH), nodes(spark), 10, 10)
    got = sorted((r.reached_id, r.path_labels) for r in out.collect())
    assert got == [("B", "a"), ("C", "a"), ("D", "a-->b"), ("D", "a-->c"), ("E", "a-->c"), ("F", "a-->c")]


def test_override_last_mapping_wins(spark):
    mentions = spark.createDataFrame(
        [("EMA", "k", 1, "Dravo", "gout", "t"), ("EMA", "k", 2, "dravo", "gout", "t")],
        "source string, passage_key string, item_no int, drug_name string, disease_name string, text string")
    links = spark.createDataFrame(
        [("disease", "gout", "D1", "gout", "ok"), ("drug", "Dravo", "X1", "x", "ok"),
         ("drug", "dravo", "X2", "x2", "ok")],
        "concept_type string, name string, canonical_id string, canonical_label string, status string")
    overrides = spark.createDataFrame(
        [(1, "EMA", "Dravo", "C1", "one"), (2, "EMA", "Dravo", "C2", "two")],
        "row_no long, source string, name string, curie string, curie_label string")
    got = sorted((r.drug_name, r.drug_id, r.drug_label)
                 for r in E.link_mentions_of_source(mentions, links, overrides, "EMA").collect())
    assert got == [("Dravo", "C2", "two"), ("dravo", "X2", "x2")]


def test_combine_evidence_order(spark):
    linked = spark.createDataFrame(
        [("FDA", "p", 1, "b", "d1"), ("FDA", "p", 2, None, "d2"), ("EMA", "q", 1, "a", "d1"),
         ("EMA", "r", 1, "b", "d1"), ("EMA", "s", 1, "b", "d1")],
        "source string, passage_key string, item_no int, drug_name string, disease_name string",
    ).withColumn("drug_id", F.lit("X")).withColumn("disease_id", F.lit("Y"))
    texts = spark.createDataFrame([("FDA", "p", "t1"), ("EMA", "q", "t2"), ("EMA", "r", None), ("EMA", "s", "t1")],
                                  "source string, passage_key string, text string")
    r = E.combine_evidence(linked, texts).first()
    assert (r.drug_names, r.disease_names, r.texts, r.mentions) == ("b; a", "d1; d2", "t1; t2", 5)
    assert (r.fda, r.ema, r.pmda) == (True, True, False)


def test_three_way_regions(spark):
    ref = spark.createDataFrame([("kg_a", "1", "z"), ("kg_a", "2", "z"), ("kg_a", "3", "z"),
                                 ("kg_b", "2", "z"), ("kg_b", "3", "z"), ("kg_b", "4", "z")],
                                "kg string, drug string, disease string")
    ours = spark.createDataFrame([("3", "z"), ("5", "z")], "drug_id string, disease_id string")
    got = {(r.in_first, r.in_second, r.in_third): r["items"]
           for r in RP.three_way_overlap(ref, ours).where("level = 'drug'").collect()}
    assert got == {(True, False, False): 1, (False, True, False): 1, (False, False, True): 1,
                   (True, True, False): 1, (True, True, True): 1, (True, False, True): 0, (False, True, True): 0}


def test_evaluation_sample_raises_when_short(spark):
    df = spark.range(99).select(F.col("id").cast("string").alias("drug_id"), F.lit("d").alias("disease_id"))
    with pytest.raises(RP.TooFewRows):
        RP.evaluation_sample(df, 100)
    df = spark.range(150).select(F.col("id").cast("string").alias("drug_id"), F.lit("d").alias("disease_id"))
    sample = RP.evaluation_sample(df, 100).collect()
    assert len({r.drug_id for r in sample}) == 100


def test_label_folder_reader_matches_table_rows(spark, tmp_path_factory, archives):
    folder = tmp_path_factory.mktemp("labels")
    for r in archives.collect():
        target = folder / r.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r.content)
    files = LA.read_label_folder(spark, str(folder))
    visible = [r.path for r in archives.collect() if not r.path.rsplit("/", 1)[-1].startswith((".", "_"))]
    assert sorted(r.path for r in files.collect()) == sorted(visible)
    statuses = {r.path: r.status for r in LA.decode_archives(files).collect()}
    assert statuses["d/p1/a.zip"] == "ok" and "d/p1/._a.zip" not in statuses


def test_delimited_reader_reads_missing_tokens_as_null(spark, tmp_path_factory):
    from rxedges.sources.delimited import read_delimited
    folder = tmp_path_factory.mktemp("csv")
    # A made-up file for the test.
    (folder / "a.csv").write_text('id,name,text\n1,NA,"two\nlines"\n2,-,N/A\n3,None,ok\n')
    rows = read_delimited(spark, str(folder), "id long, name string, text string").orderBy("id").collect()
    assert [(r.id, r.name, r.text) for r in rows] == [(1, None, "two\nlines"), (2, "-", None), (3, None, "ok")]


def test_markup_and_pair_keys(spark):
    from rxedges.functions.text import pair_key, split_pair_key, strip_markup
    df = spark.createDataFrame([("<p>Treats&amp;<b>gout</b></p>\n x", "A", "B"), ("", None, "B")],
                               "html string, d string, s string")
    out = df.select(strip_markup("html").alias("t"), pair_key("d", "s").alias("k")).collect()
    assert out[0].t == "Treats&amp; gout x" and out[0].k == "A|B"
    assert out[1].k is None
    d, s = split_pair_key(F.lit("A|B"))
    assert spark.range(1).select(d, s).first() == ("A", "B")


def test_list_rendering(spark):
    from rxedges.functions.text import bracket_list, numbered_candidates
    df = spark.createDataFrame([(["a", None, "b"], [(1, "X:1", "x", 1.0), (2, "X:2", None, 0.5)])],
                               "v array<string>, c array<struct<rank:int,curie:string,label:string,score:double>>")
    r = df.select(bracket_list("v").alias("b"), numbered_candidates("c").alias("n")).first()
    assert r.b == "[a, b]"
    assert r.n == "1: X:1 (x) [1.000]\n2: X:2 () [0.500]"
