"""Jobs that explain and compare the lists, against plain versions and laws."""

import datetime
import itertools

import pytest
from pyspark.sql import functions as F

import plain
from rxedges.operators.families import comparable_texts
from rxedges.plans import queries as Q
from rxedges.plans import review
from rxedges.plans.pipeline import Pipeline
from rxedges.session import PUBLISHED_DIR_CONF, Workspace
from rxedges.sources import spl
from rxedges.sources.delimited import column_profile, load_and_profile, read_delimited


@pytest.fixture(scope="module")
def pipe(spark, small_dir):
    return Pipeline(spark, small_dir)


def test_every_listed_pair_has_approval_dates(spark, small_dir, pipe):
    rows = review.first_approvals(spark, small_dir).collect()
    pairs = {(r.drug_id, r.disease_id): r for r in pipe.indication_list.collect()}
    assert len(rows) == len(pairs) and {(r.drug_id, r.disease_id) for r in rows} == set(pairs)
    for r in rows:
        flags = pairs[r.drug_id, r.disease_id]
        assert (flags.fda or r.fda_first is None) and (flags.ema or r.ema_first is None) and (flags.pmda or r.pmda_first is None)


def test_label_text_is_cut_at_paragraphs_items_and_cells():
    # A label made up for this test.
    ns = 'xmlns="urn:hl7-org:v3"'
    body = spl.ET.fromstring(f"<text {ns}>Lead<paragraph>For <b>gout</b> &amp;\n pain</paragraph>tail<list><item>one</item>"
                             "<item> </item><item>two<paragraph>three</paragraph>four</item></list></text>")
    assert spl._pieces(body) == ["Lead", "For gout & pain", "tail", "one", "two", "three", "four"]


def test_list_context_covers_the_list(spark, small_dir, pipe):
    rows = review.indication_list_context(spark, small_dir)
    assert rows.select("drug_id", "disease_id").distinct().count() == pipe.indication_list.count()
    assert rows.groupBy("drug_id", "disease_id", "context_key", "context_value").count().where("count > 1").isEmpty()
    assert not rows.where("passages > 0").isEmpty()


def test_passage_families_match_brute_force(spark, small_dir, pipe):
    passages = pipe.passages.collect()
    runs = []
    for r in passages:
        words = plain.nf(r.text).split(" ")
        runs.append({" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))} - {""})
    family = list(range(len(passages)))
    for a, b in itertools.combinations(range(len(passages)), 2):
        if passages[a].polarity == passages[b].polarity and runs[a] and runs[b]:
            if 10 * len(runs[a] & runs[b]) >= 9 * len(runs[a] | runs[b]) and family[a] != family[b]:
                old, new = family[b], family[a]
                family = [new if f == old else f for f in family]
    want = {}
    for r, f in zip(passages, family):
        members = [(p.source, p.passage_key) for p, g in zip(passages, family) if g == f]
        want[r.source, r.polarity, r.passage_key] = (*min(members), len(members))
    got = {(r.source, r.polarity, r.passage_key): (r.lead_source, r.lead_key, r.members)
           for r in review.passage_families(spark, small_dir).collect()}
    assert got == want and any(v[2] > 1 for v in want.values())


def test_texts_that_only_share_a_rare_run_are_not_compared(spark):
    # 20 texts of 30 runs each share one rare run; the last one is a near copy of the first.
    texts = [(f"{k:02}", "indication", ["rare", *[f"{k} {n}" for n in range(29)]]) for k in range(20)]
    texts.append(("20", "indication", ["rare", *[f"0 {n}" for n in range(28)], "other"]))
    rows = spark.createDataFrame(texts, "id string, polarity string, runs array<string>")
    assert [tuple(r) for r in comparable_texts(rows, 0.9, Workspace(spark)).collect()] == [("00", "20")]


def test_release_diff_leads_from_the_old_list_to_the_new(spark, small_dir, pipe):
    new = pipe.indication_list.count() + pipe.contraindication_list.count()
    changes = review.release_diff(spark, small_dir, "1990-01-01 00:00:00+00:00").groupBy("change").count().collect()
    # Without labels and replies there was no list.
    assert {r.change: r["count"] for r in changes} == {"added": new}
    rows = review.release_diff(spark, small_dir).collect()
    keys = {(r.drug_id, r.disease_id, r.indication) for r in rows}
    listed = {(r.drug_id, r.disease_id, sign) for sign, frame in ((True, pipe.indication_list), (False, pipe.contraindication_list))
              for r in frame.collect()}
    assert len(keys) == len(rows) and 0 < len(rows)
    assert all(((r.drug_id, r.disease_id, r.indication) in listed) == (r.change == "added") for r in rows)


class SilentBackend:
    """Fails if anything is sent."""

    def reply(self, requests):
        assert requests.isEmpty()
        return requests.select("request_key", F.lit("").alias("reply"), F.lit("ok").alias("status"))


def test_enrichment_round_adds_pairs_and_sends_nothing_twice(spark, small_dir, pipe, tmp_path):
    spark.conf.set(PUBLISHED_DIR_CONF, str(tmp_path))
    try:
        first = sorted(map(tuple, Q.enrichment_round(spark, small_dir).collect()))
        second = sorted(map(tuple, Q.enrichment_round(spark, small_dir, backend=SilentBackend()).collect()))
    finally:
        spark.conf.unset(PUBLISHED_DIR_CONF)
    assert first == second
    kept = {r[:3] for r in first if not r[5]}
    known = {(r.drug_id, r.disease_id, True) for r in pipe.indication_list.collect()} | {
        (r.drug_id, r.disease_id, False) for r in pipe.contraindication_list.collect()}
    assert kept == known and len(first) > len(kept)


def test_delimited_files_load_unchanged(spark, tmp_path):
    rows = [(1, "a,b", " padded "), (2, 'say "x"', "two\r\nlines\n"), (3, "NA", "tab\there"), (4, None, "\\ and \\\""), (4, "", "é, ß")]
    table = spark.createDataFrame(rows, "n long, a string, b string")
    table.write.csv(str(tmp_path / "t"), header=True, quote='"', escape='"', nullValue="", emptyValue="",
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = read_delimited(spark, str(tmp_path / "t"), table.schema)
    want = [(n, None if a in ("", "NA") else a, b) for n, a, b in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(want, key=str)
    profile = load_and_profile(spark, {"t": (str(tmp_path / "t"), ",", table.schema)}, Workspace(spark, str(tmp_path / "w")))
    assert {tuple(r) for r in profile.collect()} == {
        ("t", "n", 5, 0, 4, 5), ("t", "a", 5, 3, 2, 10), ("t", "b", 5, 0, 5, sum(len(b) for _, _, b in rows))}
    assert {tuple(r) for r in column_profile(table.limit(0)).collect()} == {(c, 0, 0, 0, 0) for c in ("n", "a", "b")}
