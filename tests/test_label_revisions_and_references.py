"""Section texts, disease changes between revisions, context rounds and comparisons by hierarchy, against plain versions."""

import io
import re
import zipfile
from collections import defaultdict

import plain
import pytest
from pyspark.sql import functions as F

from rxedges.operators import enrich as EN
from rxedges.operators import labels as LB
from rxedges.operators import ontology as O
from rxedges.operators import reports as RP
from rxedges.plans import queries as Q
from rxedges.plans import review
from rxedges.session import PUBLISHED_DIR_CONF, Workspace
from rxedges.sources.label_archives import write_full_text


@pytest.fixture(scope="module")
def listed(small_dir):
    return plain.indication_list(small_dir)


def archive(xml: str) -> bytearray:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("label.xml", xml)
    return bytearray(data.getvalue())


def test_full_text_keeps_order_depth_and_escapes(spark):
    # A label made up for this test.
    xml = """<document xmlns="urn:hl7-org:v3"><section><code code="A"/><title>One <b>two</b></title>
      <text>a<br/>b &lt;5&gt; &amp;  &#174;<!-- no --> <p note="x &gt; y">c</p></text>
      <component><section><text/></section></component></section>tail<section><title/><component><code code="C"/></component></section></document>"""
    rows = [("a.zip", archive(xml)), ("bad.zip", bytearray(b"no archive")), ("._a.zip", archive(xml)), ("cut.zip", archive(xml[:-9]))]
    files = spark.createDataFrame(rows, "path string, content binary")
    assert [tuple(r) for r in write_full_text(Workspace(spark), files).orderBy("section_no").collect()] == [
        ("a.zip", 1, 1, "A", "One two", "a b &lt;5&gt; &amp; ® c"), ("a.zip", 2, 2, None, None, ""), ("a.zip", 3, 1, None, "", "")]


def test_full_text_has_every_section_of_every_label(spark, small_dir):
    found = {r.path: r.n for r in review.label_full_text(spark, small_dir).groupBy("path").agg(F.count("*").alias("n")).collect()}
    scanned = Q.label_archive_scan(spark, small_dir).where("status = 'ok'").collect()
    assert found == {r.path: n for r in scanned if (n := len(re.findall(r"<(?:\w+:)?section[\s>/]", r.xml)))}


def test_disease_changes_skip_versions_without_passage_and_start_after_the_first(spark):
    passages = spark.createDataFrame([("s", True, v) for v in (1, 3, 4, 5)] + [("s", False, 3)], "set_id string, indication boolean, version long")
    diseases = spark.createDataFrame([("s", True, 1, "x"), ("s", True, 3, "x"), ("s", True, 3, "y"), ("s", True, 5, "y"), ("s", False, 3, "z")],
                                     "set_id string, indication boolean, version long, disease_id string")
    assert {tuple(r)[1:] for r in LB.disease_changes(passages, diseases).collect()} == {
        (3, True, "y", "added", 1), (4, True, "x", "removed", 3), (4, True, "y", "removed", 3), (5, True, "y", "added", 4)}


def test_disease_changes_match_brute_force(spark, medium_dir):
    link = plain.link_table(medium_dir)
    current = plain.current_replies(medium_dir)
    replied = set(zip(current.task, current.source, current.subject))
    states = defaultdict(dict)
    for p in plain.passages(medium_dir).itertuples():
        if p.source == "FDA" and (f"{p.polarity}_list", "FDA", p.passage_key) in replied:
            set_id, version = p.passage_key.rsplit(":", 1)
            states[set_id, p.polarity == "indication"][int(version)] = set()
    for polarity in ("indication", "contraindication"):
        for m in plain.mentions(medium_dir, polarity).itertuples():
            disease = link("disease", m.disease_name)[2]
            if m.source == "FDA" and disease is not None:
                set_id, version = m.passage_key.rsplit(":", 1)
                states[set_id, polarity == "indication"][int(version)].add(disease)
    want = set()
    for (set_id, indication), versions in states.items():
        order = sorted(versions)
        for old, new in zip(order, order[1:]):
            want |= {(set_id, new, indication, d, "added", old) for d in versions[new] - versions[old]}
            want |= {(set_id, new, indication, d, "removed", old) for d in versions[old] - versions[new]}
    got = [tuple(r) for r in review.label_disease_changes(spark, medium_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_related_pairs_prefer_same_then_broader_then_fewer_steps(spark):
    # r > a > b > c, r > d > c, and a cycle e > f > e.
    edges = [("r", "a"), ("a", "b"), ("b", "c"), ("r", "d"), ("d", "c"), ("e", "f"), ("f", "e")]
    h = spark.createDataFrame(edges, "parent string, child string")
    ours = spark.createDataFrame([("1", "a"), ("1", "d"), ("2", "b"), ("2", "c"), ("3", "f")], "drug_id string, disease_id string")
    asked = {("1", "a"): ("same", "a", 0), ("1", "c"): ("broader", "d", 1), ("1", "b"): ("broader", "a", 1), ("1", "r"): ("narrower", "a", 1),
             ("2", "c"): ("same", "c", 0), ("2", "r"): ("narrower", "b", 2), ("2", "d"): ("narrower", "c", 1), ("2", "e"): ("other_disease", None, None),
             ("3", "e"): ("broader", "f", 1), ("4", "a"): ("unlisted_drug", None, None)}
    references = spark.createDataFrame([("k", *pair) for pair in asked], "kg string, drug_id string, disease_id string")
    assert {(r[1], r[2]): tuple(r)[3:] for r in RP.related_reference_pairs(references, ours, O.closure(h)).collect()} == asked


def test_reference_pairs_match_brute_force(spark, small_dir, listed):
    children = plain.hierarchy(small_dir)
    canonical = plain.load(small_dir, "concept_equivalents").set_index("curie").canonical_id.to_dict()
    diseases = defaultdict(set)
    for drug, disease in zip(listed.drug_id, listed.disease_id):
        diseases[drug].add(disease)
    below = {}

    def steps(start, end):
        below.setdefault(start, plain.bfs(children, start))
        return below[start].get(end)

    want = {}
    for r in plain.load(small_dir, "reference_pairs").itertuples():
        drug, disease = canonical.get(r.drug, r.drug), canonical.get(r.disease, r.disease)
        ours = diseases.get(drug, set())
        options = [(0, 0, disease)] if disease in ours else []
        options += [(1, n, d) for d in ours if (n := steps(d, disease)) is not None]
        options += [(2, n, d) for d in ours if (n := steps(disease, d)) is not None]
        rank, count, best = min(options, default=(3 if ours else 4, None, None))
        want[r.kg, drug, disease] = (["same", "broader", "narrower", "other_disease", "unlisted_drug"][rank], best, count)
    rows = review.reference_pairs_by_hierarchy(spark, small_dir).collect()
    assert len(rows) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want


def test_drugs_without_authorisation_match_brute_force(spark, medium_dir):
    listed = plain.indication_list(medium_dir)
    link = plain.link_table(medium_dir)
    curated = {r.name: r.curie for r in plain.load(medium_dir, "drug_overrides").sort_values("row_no").itertuples() if r.source == "EMA"}
    statuses, products = defaultdict(set), defaultdict(set)
    for r in plain.load(medium_dir, "ema_medicines").itertuples():
        if r.category == "Human" and not plain.isnull(r.inn_common_name):
            drug = curated.get(r.inn_common_name, link("drug", r.inn_common_name)[2])
            if not plain.isnull(drug):
                statuses[drug].add(None if plain.isnull(r.authorisation_status) else r.authorisation_status)
                products[drug].add(r.product_number)
    pairs = listed.groupby("drug_id").size().to_dict()
    want = {d: (sorted(s - {None}), len(products[d]), pairs[d]) for d, s in statuses.items() if d in pairs and "Authorised" not in s}
    rows = review.drugs_without_eu_authorisation(spark, medium_dir).collect()
    assert {r.drug_id: (r.statuses, r.medicines, r.pairs) for r in rows} == want and len(rows) == len(want)
    assert not listed[listed.drug_id.isin(list(want))].ema.any()


def test_patient_groups_are_whole_words_and_equal_texts_are_asked_apart(spark):
    # Passages made up for this test.
    passages = spark.createDataFrame([("FDA", "1", "For adults, and Children."), ("FDA", "2", "For adults, and Children."), ("EMA", "1", "In adulthood")],
                                     "source string, passage_key string, text string")
    mentions = spark.createDataFrame([("FDA", "1", 1, "A", "gout"), ("FDA", "2", 1, "B", "gout"), ("EMA", "1", 2, "A", "flu"), ("EMA", "1", 1, "A", "gout")],
                                     "source string, passage_key string, item_no int, drug_name string, disease_name string")
    requests = EN.render_requests(EN.context_input(mentions, passages), "indication_context", "input_text", "m")
    replies = EN.PatientGroupBackend().reply(requests).join(requests, "request_key").collect()
    groups = '"context":[{"patient_type":"adult"},{"patient_type":"pediatric"}]'
    assert {(r.source, r.passage_key): r.reply for r in replies} == {
        ("FDA", "1"): f'[{{"drug":"A","disease":"gout",{groups}}}]', ("FDA", "2"): f'[{{"drug":"B","disease":"gout",{groups}}}]',
        ("EMA", "1"): '[{"drug":"A","disease":"gout","context":[]},{"drug":"A","disease":"flu","context":[]}]'}


class Counting(EN.PatientGroupBackend):
    def __init__(self):
        self.sent = []

    def reply(self, requests):
        self.sent.append(requests.count())
        return super().reply(requests)


def test_context_round_adds_context_once(spark, small_dir, listed, tmp_path):
    spark.conf.set(PUBLISHED_DIR_CONF, str(tmp_path))
    try:
        backend = Counting()
        first = {tuple(r) for r in review.context_round(spark, small_dir, backend).collect()}
        again = {tuple(r) for r in review.context_round(spark, small_dir, backend).collect()}
    finally:
        spark.conf.unset(PUBLISHED_DIR_CONF)
    assert first == again and backend.sent[0] > 0 and backend.sent[1] == 0
    assert {r[:2] for r in first} == set(zip(listed.drug_id, listed.disease_id))
    logged = {tuple(r)[:4] for r in review.indication_list_context(spark, small_dir).collect() if r.context_key}
    assert {r[:4] for r in first if r[2] and not r[5]} == logged and any(r[5] for r in first)
