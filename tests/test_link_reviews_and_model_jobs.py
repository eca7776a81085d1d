"""Link reviews, jobs that ask a model, and the publishing stage, against plain versions."""

import json

import pandas as pd
import plain
import pytest

from rxedges.operators import edges as E
from rxedges.operators import linking as LK
from rxedges.operators import reports as RP
from rxedges.operators.enrich import PandasBackend
from rxedges.plans import queries as Q
from rxedges.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark, small_dir):
    return Pipeline(spark, small_dir)


@pytest.fixture(autouse=True)
def one_pipeline(monkeypatch, pipe):
    """All jobs share the tables written for the first one."""
    monkeypatch.setattr(Q, "_p", lambda spark, data_dir: pipe)


def client(answer):
    """A made-up model: ``answer(task, input)`` gives its reply, None for a failure."""
    def send(batch):
        replies = [answer(task, text) for task, text in zip(batch["task"], batch["input_text"])]
        return pd.DataFrame({"request_key": batch["request_key"], "reply": replies, "status": ["error" if r is None else "ok" for r in replies]})
    return PandasBackend(send, partitions=2)


# ---- offline reviews -----------------------------------------------------------------------

def test_links_are_verified_by_shared_words(spark, small_dir, pipe):
    rows = Q.offline_link_verification(spark, small_dir).collect()
    assert len(rows) == pipe.links.where("status = 'ok'").count() > 0
    for r in rows:
        a, b = set(plain.toks(r.name)), set(plain.toks(r.hit_label))
        share = len(a & b) / len(a | b) if a | b else 0
        assert r.jaccard == pytest.approx(share) and r.verified == (share >= 0.5)


def test_unverified_links_are_chosen_anew_or_dropped(spark):
    verified = spark.createDataFrame([("disease", "kept", "A", True), ("disease", "better", "A", False), ("disease", "worse", "A", False),
                                      ("disease", "alone", "A", False), ("drug", "pill", "A", True)],
                                     "concept_type string, name string, hit_id string, verified boolean")
    candidates = spark.createDataFrame([("kept", "B", 1, 1.0), ("better", "B", 1, 0.5), ("better", "C", 2, 0.5), ("worse", "B", 1, 0.4)],
                                       "name string, curie string, rank int, score double")
    equivalents = spark.createDataFrame([("A", "A1", "a")], "curie string, canonical_id string, canonical_label string")
    assert {tuple(r) for r in LK.rerank_links(verified, candidates, equivalents).collect()} == {
        ("kept", "A", "first_hit", "A1", "a"), ("better", "B", "reranked", None, None)}


def test_drug_candidates_prefer_one_namespace(spark, small_dir, pipe):
    names = [r.drug_name for r in pipe.passages.select("drug_name").distinct().collect()]
    found = plain.candidates(names, plain.load(small_dir, "concept_synonyms"), "drug")
    want = {}
    for name, options in found.items():
        if options:
            rank, curie, _ = min(options, key=lambda o: ("RXCUI" not in o[1], o[0]))
            want[name] = (curie, rank, "RXCUI" in curie)
    assert {r.name: (r.curie, r.rank, r.preferred) for r in Q.prefer_namespace(spark, small_dir).collect()} == want and want


def test_failed_names_match_by_the_beginning_of_their_last_word(spark, small_dir, pipe):
    synonyms = plain.load(small_dir, "concept_synonyms")
    canonical = plain.load(small_dir, "concept_equivalents").set_index("curie").canonical_id.to_dict()
    forms = {(r.concept_type, tuple(plain.toks(r.synonym)), r.curie) for r in synonyms.itertuples() if plain.toks(r.synonym)}
    names = {(kind, " ".join(words)[:-2]) for kind, words, _ in sorted(forms)[::9] if len(words[-1]) > 3} | {("disease", "no such thing")}
    links = spark.createDataFrame([(*n, "no_match") for n in sorted(names)], "concept_type string, name string, status string")
    want = {}
    for kind, name in names:
        *head, last = name.split(" ")
        hits = [c for k, words, c in forms if k == kind and list(words[:-1]) == head and words[-1].startswith(last)]
        if hits and min(hits) in canonical:
            want[kind, name] = (min(hits), canonical[min(hits)])
    got = LK.repair_failed_links(links, pipe.tables.concept_synonyms, pipe.tables.concept_equivalents).collect()
    assert {(r.concept_type, r.name): (r.hit_id, r.canonical_id) for r in got} == want and want


def test_both_ends_are_renormalized_and_no_row_is_lost(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "drug_id string, disease_id string")
    equivalents = spark.createDataFrame([("a", "A", "one"), ("b", "A", "one"), ("y", "Y", None)], "curie string, canonical_id string, canonical_label string")
    assert {tuple(r) for r in E.renormalize(edges, equivalents).collect()} == {
        ("a", "x", "A", "one", None, None), ("b", "x", "A", "one", None, None), ("c", "y", None, None, "Y", None)}


# ---- publishing ----------------------------------------------------------------------------

def test_published_counts_signs_and_conflicts(spark, medium_dir, monkeypatch):
    p = Pipeline(spark, medium_dir)
    monkeypatch.setattr(Q, "_p", lambda *_: p)
    counts = {r.metric: r.value for r in Q.publish_and_assess(spark, medium_dir).collect()}
    children = plain.hierarchy(medium_dir)
    treated, harmed = (plain.downfill(rows, children) for rows in (plain.indication_list(medium_dir), plain.contraindication_list(medium_dir)))
    targets = plain.load(medium_dir, "target_entities")
    wanted = set(targets[targets.entity_type == "disease"].curie.dropna())
    for name, rows in (("indications", treated), ("contraindications", harmed)):
        assert counts.pop(f"{name}_inferred") == sum(inferred for *_, inferred in rows)
        assert counts.pop(f"{name}_asserted") == sum(not inferred for *_, inferred in rows)
    signed = {(d, s, True) for d, s, inferred in treated if not inferred} | {(d, s, False) for d, s, inferred in harmed if not inferred}
    assert {tuple(r) for r in E.signed_edges(p.indication_list, p.contraindication_list).collect()} == signed
    assert counts.pop("signed_edges") == len(signed)
    assert counts.pop("uncovered_target_diseases") == len(wanted - {s for _, s, _ in treated})
    assert counts.pop("novel_pairs") == RP.novel_edges(p.indication_list, p.tables.reference_pairs).count()
    regions = RP.drug_list_overlap(p.indication_list, p.contraindication_list, p.tables.target_entities).groupBy("region").count().collect()
    assert {f"drugs_{r.region}": r["count"] for r in regions} == {k: v for k, v in counts.items() if v}

    found = {(r.drug_id, r.disease_id, r.indication_inferred, r.contraindication_inferred)
             for r in Q.indication_contraindication_conflicts(spark, medium_dir).collect()}
    other = {(d, s): inferred for d, s, inferred in harmed}
    assert found == {(d, s, inferred, other[d, s]) for d, s, inferred in treated if (d, s) in other}


# ---- jobs that ask a model -----------------------------------------------------------------

def test_lists_tags_and_contexts_from_a_model(spark, small_dir, pipe):
    context = json.dumps([{"drug": "A", "disease": "gout", "context": [{"stage": "late"}]}])
    answers = {"allergen_tag": " true ", "diagnostic_tag": "False", "indication_context": context}
    backend = client(lambda task, text: answers.get(task) or (None if len(text) % 3 == 0 else f"gout|{len(text)}"))
    lists = Q.model_list_extraction(spark, small_dir, backend, "m").collect()
    texts = {(f"{r.polarity}_list", r.source, r.passage_key): r.text for r in pipe.passages.collect()}
    assert lists and all(r.reply == (None if (n := len(texts[r.task, r.source, r.subject])) % 3 == 0 else f"gout|{n}") for r in lists)
    pending = Q.pending_model_requests(spark, small_dir)
    assert len(lists) == pending.where("task like '%_list'").count()
    tags = Q.model_entity_tags(spark, small_dir, backend, "m").collect()
    assert len(tags) == pending.where("task like '%_tag'").count() and all(r.verdict == (r.task == "allergen_tag") for r in tags)
    contexts = Q.model_context_extraction(spark, small_dir, backend, "m").collect()
    assert contexts and {(r.disease, r.context_key, r.context_value) for r in contexts} == {("gout", "stage", "late")}


def test_a_model_keeps_rechooses_and_drops_links(spark, small_dir, pipe):
    def answer(task, text):
        if task == "link_verification":
            return "TRUE" if len(text.split("\t")[0]) % 2 else "FALSE"
        name, *options = text.split("\n")
        if len(name) % 4 == 0:
            return "X:0"  # an id that was not offered
        return options[-1].split(" ")[1] if options and options[-1] else "NONE"

    verified = {(r.concept_type, r.name): r.verified for r in Q.model_link_verification(spark, small_dir, client(answer), "m").collect()}
    assert len(set(verified.values())) == 2 and all(v == bool(len(name) % 2) for (_, name), v in verified.items())
    audit = Q.model_rerank_links(spark, small_dir, client(answer), "m", audit=True).collect()
    assert {(r.concept_type, r.name) for r in audit} == set(verified)
    for r in audit:
        last = (r.candidate_ids or "").split("|")[-1]
        if verified[r.concept_type, r.name]:
            assert (r.choice, r.chosen_id) == ("first option correct", r.hit_id)
        elif len(r.name) % 4 == 0 or not last:
            assert (r.choice, r.chosen_id) == ("dropped", None)
        else:
            assert (r.choice, r.chosen_id) == ("reranked", last), r
    kept = Q.model_rerank_links(spark, small_dir, client(answer), "m").collect()
    assert {(r.concept_type, r.name, r.chosen_id) for r in kept} == {(r.concept_type, r.name, r.chosen_id) for r in audit if r.chosen_id}
    assert {r.choice for r in audit} == {"first option correct", "reranked", "dropped"}


def test_a_model_proposes_ids_and_judges_labels(spark, small_dir, pipe):
    def answer(task, text):
        first, second = text.split("\t")
        if task == "sufficiency":
            return "TRUE" if len(first) <= len(second) else "FALSE"
        return f" {second}\n" if len(first) % 2 else "MONDO:none"

    nodes = set(plain.load(small_dir, "disease_nodes").id)
    proposed = Q.model_propose_ids(spark, small_dir, client(answer), "m").collect()
    for r in proposed:
        assert r.confirmed == bool(len(r.name) % 2) and r.in_ontology == (r.confirmed and r.linked_id in nodes)
    judged = Q.model_sufficiency(spark, small_dir, client(answer), "m").collect()
    assert proposed and judged and all(r.sufficient == (len(r.disease_name) <= len(r.disease_label)) for r in judged)
