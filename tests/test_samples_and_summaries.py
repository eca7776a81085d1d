"""Draws with replacement, set summaries and reply fields against plain versions."""

import collections
import json

import pytest
from pyspark.sql import functions as F

import plain
from rxedges.operators import replies as R
from rxedges.operators.reports import TooFewRows, evaluation_draws
from rxedges.operators.sketches import set_overlaps, set_summaries
from rxedges.plans import review
from rxedges.session import Workspace


def pairs(spark, n):
    return spark.range(n).select(F.concat(F.lit("D"), "id").alias("drug_id"), F.lit("M").alias("disease_id"), F.col("id").alias("extra"))


def test_draws_with_replacement(spark):
    rows = pairs(spark, 50)
    draws = evaluation_draws(rows, 20_000, bucket_rows=7).collect()
    assert sorted(r.draw_no for r in draws) == list(range(1, 20_001))
    counts = collections.Counter(r.extra for r in draws)
    assert len(counts) == 50 and all(300 < c < 500 for c in counts.values())
    again = evaluation_draws(rows.repartition(5), 20_000, bucket_rows=7).collect()
    assert sorted(draws) == sorted(again)
    assert all(r.drug_id == f"D{r.extra}" for r in draws[:100])
    with pytest.raises(TooFewRows):
        evaluation_draws(rows.limit(0), 1)
    assert evaluation_draws(rows.limit(0), 0).count() == 0


def test_overlaps_from_merged_summaries(spark):
    sets = {"a": range(0, 200_000), "b": range(150_000, 300_000), "c": range(5), "d": range(0)}
    items = [spark.range(s.start, s.stop).select(F.lit(n).alias("name"), F.col("id").cast("string").alias("item")) for n, s in sets.items()]
    items = items[0].unionByName(items[1]).unionByName(items[2]).unionByName(spark.createDataFrame([("d", None)], "name string, item string"))
    got = {(r.list_a, r.list_b): (r.shared, r.either) for r in set_overlaps(set_summaries(items)).collect()}
    assert len(got) == 6 and got["c", "d"] == (0, 5)
    for (a, b), (shared, either) in got.items():
        exact = len(set(sets[a]) | set(sets[b]))
        assert abs(either - exact) <= 0.03 * exact and abs(shared - len(set(sets[a]) & set(sets[b]))) <= 0.03 * exact
        assert 0 <= shared <= either


def test_small_graph_overlaps_are_exact(spark, small_dir):
    equivalents = plain.load(small_dir, "concept_equivalents").set_index("curie").canonical_id.to_dict()
    sets = collections.defaultdict(set)
    for r in plain.load(small_dir, "reference_pairs").itertuples():
        sets[r.kg].add((equivalents.get(r.drug, r.drug), equivalents.get(r.disease, r.disease)))
    for name, rows in (("indications", plain.indication_list(small_dir)), ("contraindications", plain.contraindication_list(small_dir))):
        sets[name] = set(zip(rows.drug_id, rows.disease_id))
    got = {(r.list_a, r.list_b): (r.shared, r.either) for r in review.approx_graph_overlap(spark, small_dir).collect()}
    assert got == {(a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a in sets for b in sets if a < b}


def fields(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for name, inner in value.items() if isinstance(value, dict) else []:
        yield from fields(inner, f"{path}.{name}")
    for inner in value if isinstance(value, list) else []:
        yield from fields(inner, f"{path}[]")


def test_reply_fields(spark):
    # Made-up model replies of changing shape.
    replies = ['[{"drug": "A", "context": [{"stage": "late"}, {"stage": 2}]}]', '```json\n{"a": {"b": [1.5, null, true, []]}}\n```', "7", "null",
               '{"Drug": {}}', '[1] and more', '1} {', '1] [', "1, 2", "", "{'a': 1}", '[{"drug": "A"']
    current = spark.createDataFrame([("m1" if k % 2 else "m2", "FDA", str(k), r) for k, r in enumerate(replies)],
                                    "model string, source string, subject string, reply string").withColumn("task", F.lit("indication_context"))
    want = collections.defaultdict(list)
    for k, reply in enumerate(replies):
        body = reply.removeprefix("```json").removesuffix("```")
        try:
            found = list(fields(json.loads(body)))
        except ValueError:
            found = [("", "unparsed")]
        for path, kind in found:
            want["m1" if k % 2 else "m2", path, kind].append(k)
    got = {(r.model, r.path, r.type): (r.replies, r["values"]) for r in R.reply_fields(current, Workspace(spark)).collect()}
    assert got == {key: (len(set(ks)), len(ks)) for key, ks in want.items()}
    assert R.reply_fields(current.limit(0), Workspace(spark)).count() == 0
