"""Closures of hierarchies with diamonds and cycles, against plain walks."""

import random
from collections import defaultdict

import plain
import pytest

from rxedges.operators import ontology as O
from rxedges.plans import queries as Q
from rxedges.session import PUBLISHED_DIR_CONF


def edges_of(spark, pairs):
    return spark.createDataFrame(sorted(pairs), "parent string, child string")


def walked(pairs):
    children = defaultdict(set)
    for parent, child in pairs:
        children[parent].add(child)
    return {(src, node, depth) for src in list(children) for node, depth in plain.bfs(children, src).items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_closure_has_the_shortest_paths(spark, seed):
    draw = random.Random(seed)
    pairs = {(str(draw.randrange(30)), str(draw.randrange(30))) for _ in range(40)} | {(f"c{n}", f"c{n + 1}") for n in range(20)}
    rows = [tuple(r) for r in O.closure(edges_of(spark, pairs)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == walked(pairs)


def test_closure_of_nothing(spark):
    assert O.closure(spark.createDataFrame([], "parent string, child string")).isEmpty()


def test_stored_closures_are_built_once_and_follow_changes(spark, tmp_path, monkeypatch):
    built = []
    build = O.closure
    monkeypatch.setattr(O, "closure", lambda edges: built.append(1) or build(edges))
    spark.conf.set(PUBLISHED_DIR_CONF, str(tmp_path))
    try:
        chain = {("a", "b"), ("b", "c")}
        for pairs in (chain, chain, chain | {("c", "d")}):
            assert {tuple(r) for r in O.stored_closure(edges_of(spark, pairs)).collect()} == walked(pairs)
    finally:
        spark.conf.unset(PUBLISHED_DIR_CONF)
    assert len(built) == 2


def test_drugs_for_disease_match_brute_force(spark, small_dir):
    listed = plain.indication_list(small_dir)
    targets = plain.load(small_dir, "target_entities")
    children = plain.hierarchy(small_dir)
    want = set()
    for disease in set(targets[targets.entity_type == "disease"].curie.dropna()):
        direct = set(listed[listed.disease_id == disease].drug_id)
        lower = set(listed[listed.disease_id.isin(list(plain.bfs(children, disease)))].drug_id)
        want |= {(disease, drug, drug not in direct) for drug in direct | lower}
    rows = [tuple(r) for r in Q.drugs_for_disease(spark, small_dir).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want and want
