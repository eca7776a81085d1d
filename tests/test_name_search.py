"""Searches among synonyms (by trie, score bound and prefix) and reviewed lists, against brute force."""

import collections
import random

import pytest
from pyspark.sql import functions as F

import plain
from rxedges.operators import enrich as EN
from rxedges.operators import linking as LK
from rxedges.operators.completion import complete_names
from rxedges.plans import review
from rxedges.session import PUBLISHED_DIR_CONF, Workspace

SYNONYMS = "curie string, label string, synonym string, concept_type string"


def made_up_synonyms(rng, n):
    words = ["type", "type", "type", "1", "2", "renal", "acute", "failure", "syndrome", "gout", "re", "x"]
    return [(f"C:{rng.randrange(n)}", rng.choice("ab"), " ".join(rng.choices(words, k=rng.randrange(1, 6))), "disease") for _ in range(n)]


@pytest.mark.parametrize("k", [1, 3, 30])
def test_candidates_under_a_score_bound(spark, k):
    rng = random.Random(k)
    rows = made_up_synonyms(rng, 300)
    names = sorted({r[2] for r in made_up_synonyms(rng, 80)} | {"unheard", "type unheard 2", "", "Type-2"})
    table = spark.createDataFrame(rows, SYNONYMS)
    got = collections.defaultdict(list)
    for r in LK.candidate_concepts(spark.createDataFrame([(n,) for n in names], "name string"), table, k=k).collect():
        got[r.name].append((r.rank, r.curie, r.score))
    want = plain.candidates(names, table.toPandas(), k=k)
    assert {n: sorted(v) for n, v in got.items()} == {n: v for n, v in want.items() if v}


@pytest.mark.parametrize("subset_tokens", [1, 2, 3])
def test_candidates_of_forms_longer_than_the_subsets(spark, monkeypatch, subset_tokens):
    monkeypatch.setattr(LK, "SUBSET_TOKENS", subset_tokens)
    test_candidates_under_a_score_bound(spark, 3)


def test_concepts_that_share_a_common_word_are_not_all_compared(spark):
    names = spark.createDataFrame([(1, 2, ["type"])], "nid long, size int, t array<string>")
    rows = [(f"C:{i:04}", 2, [str(i), "type"]) for i in range(2000)] + [("C:9999", 1, ["type"])]
    synonyms = spark.createDataFrame(rows, "curie string, size int, t array<string>")
    got = LK._best_by_subset(names, synonyms, Workspace(spark), k=3).collect()
    assert sorted(got) == [(1, "C:0000", 1 / 3), (1, "C:0001", 1 / 3), (1, "C:9999", 1 / 2)]


def test_choices_are_spread_over_tasks(spark):
    text = "renal gout\n1: C:1 (gout) [0.500]\n2: C:2 (gout renal) [0.400]"
    requests = spark.range(40).select(F.col("id").cast("string").alias("request_key"), F.lit("rerank").alias("task"), F.lit(text).alias("input_text"))
    got = EN.OfflineBackend(None, by_label=True)._choices(requests.coalesce(1)).select("reply", F.spark_partition_id().alias("task")).collect()
    assert len(got) == 40 and {r.reply for r in got} == {"C:2"}
    assert len({r.task for r in got}) > 1


def test_link_reviews_leave_the_synonyms_alone(spark):
    requests = spark.createDataFrame([("k", "link_verification", "gout\tgout")], "request_key string, task string, input_text string")
    assert [tuple(r) for r in EN.OfflineBackend(None).reply(requests).collect()] == [("k", "TRUE", "ok")]
    assert EN.OfflineBackend(None).reply(requests.where("task is null")).collect() == []


def completions(name, forms, k=30):
    """forms: (normal form, curie) of one kind."""
    *whole, last = plain.nf(name).split(" ")
    best = {}
    for form, curie in forms:
        words = form.split(" ")
        if set(whole) <= set(words) and any(w.startswith(last) for w in words):
            best[curie] = min(best.get(curie, (2,)), (form != plain.nf(name), len(form), form))
    ranked = sorted(best, key=lambda c: (*best[c][:2], c))[:k]
    return [(i, c, best[c][2]) for i, c in enumerate(ranked, 1)]


def test_name_completion(spark, small_dir):
    made_up = made_up_synonyms(random.Random(4), 200)
    table = spark.createDataFrame(made_up, SYNONYMS)
    names = ["r", "type r", "type type", "failure re", "zzz", "re zzz", "zzz re", "RE", "1", "", "acute type 2"]
    asked = spark.createDataFrame([("disease", n) for n in names] + [("drug", "r")], "concept_type string, name string")
    got = {r.name: r for r in complete_names(asked, table).groupBy("name").pivot("concept_type").count().collect()}
    assert "zzz" not in got and "re zzz" not in got
    forms = {(plain.nf(s), c) for c, _, s, _ in made_up}
    for k in (2, 30):
        found = collections.defaultdict(list)
        for r in complete_names(asked, table, k).collect():
            found[r.name].append((r.rank, r.curie, r.completion))
        want = {n: completions(n, forms, k) for n in names if n}
        assert {n: sorted(v) for n, v in found.items()} == {n: v for n, v in want.items() if v}
    # A linked name has its first hit at rank 1.
    link = plain.link_table(small_dir)
    first = {(r.concept_type, r.name): r.curie for r in review.name_completion(spark, small_dir).where("rank = 1").collect()}
    hits = {key: link(*key)[0] for key in first}
    assert sum(h is not None for h in hits.values()) > 50
    assert all(h in (None, first[key]) for key, h in hits.items())


def test_reviewed_lists(spark, small_dir, tmp_path, monkeypatch):
    spark.conf.set(PUBLISHED_DIR_CONF, str(tmp_path))
    try:
        got = {(r.drug_id, r.disease_id, r.indication): r for r in review.reviewed_lists(spark, small_dir).collect()}
    finally:
        spark.conf.unset(PUBLISHED_DIR_CONF)
    synonyms, equivalents = plain.load(small_dir, "concept_synonyms"), plain.load(small_dir, "concept_equivalents").set_index("curie")
    labels = synonyms.groupby(["concept_type", "curie"]).label.min()
    first = plain.link_table(small_dir)
    before = {(r.drug_id, r.disease_id, sign) for sign, rows in ((True, plain.indication_list(small_dir)), (False, plain.contraindication_list(small_dir)))
              for r in rows.itertuples()}
    outcomes = collections.Counter()

    def alike(a, b):
        a, b = set(plain.toks(a)), set(plain.toks(b))
        return len(a & b) / len(a | b) if a | b else 0.0

    def reviewed(_):
        known = {}

        def link(kind, name):
            if (kind, name) not in known:
                hit, label, *_ = first(kind, name)
                outcome = "kept"
                if hit is None or alike(name, label) < 0.5:
                    options = plain.candidates([name], synonyms, kind).get(name, [])
                    score, _, best = max([(alike(name, labels[kind, c]), -rank, c) for rank, c, _ in options], default=(0, 0, None))
                    outcome = "chosen" if score >= 0.5 else "dropped" if hit else "unlinked"
                    hit = best if score >= 0.5 else None
                outcomes[outcome] += 1
                row = equivalents.loc[hit] if hit in equivalents.index else None
                known[kind, name] = (hit, None, None, None, None) if row is None else (
                    hit, None, row.canonical_id, None if plain.isnull(row.canonical_label) else row.canonical_label, "ok")
            return known[kind, name]
        return link
    monkeypatch.setattr(plain, "link_table", reviewed)
    want = {(r.drug_id, r.disease_id, sign): (r.drug_label, r.disease_label) for sign, rows in (
        (True, plain.indication_list(small_dir)), (False, plain.contraindication_list(small_dir))) for r in rows.itertuples()}
    assert outcomes["kept"] and outcomes["chosen"]
    assert {k: (r.drug_label, r.disease_label) for k, r in got.items()} == want
    assert all(r.added == (k not in before) and r.mentions > 0 for k, r in got.items())
