"""Summaries of bounded size: frequent items, and sets that can be merged and intersected.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
task (the mergeable form: add the batch's counts, then subtract the
(k+1)-th largest counter from all and drop those that fall to zero or below).
Each estimate undercounts by at most n/(k+1) for the n rows the task saw, so
summing the per-task summaries in a grouped aggregate gives estimates within
N/(k+1) of the exact count, never above it. Memory per task is O(k) no matter
how many distinct values or rows flow through it.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxedges.session import ship_code

_SUMMARY = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("est", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _prune(counts: dict, k: int) -> dict:
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {item: c - cut for item, c in counts.items() if c > cut}


def _summarize(k: int):
    def run(batches):
        import pyarrow.compute as pc

        counts: dict = {}
        rows = 0
        for batch in batches:
            column = batch.column(0)
            rows += len(column)
            vc = pc.value_counts(pc.drop_null(column))
            for item, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counts[item] = counts.get(item, 0) + c
            counts = _prune(counts, k)
        items = list(counts)
        yield pa.RecordBatch.from_pydict(
            {"item": items + [None], "est": [counts[i] for i in items] + [0], "rows": [0] * len(items) + [rows]},
            schema=pa.schema([("item", pa.string()), ("est", pa.int64()), ("rows", pa.int64())]),
        )
    return run


def heavy_hitters(df: DataFrame, column: str, min_share: float, error: float) -> DataFrame:
    """Values whose share of rows is at least ``min_share``; estimates within ``error`` * N.

    Every value with share >= min_share is returned; no value with share below
    min_share - error is. Null values count as rows but are never reported.
    """
    k = math.ceil(2.0 / error)
    ship_code(df.sparkSession)
    summaries = df.select(F.col(column).cast("string")).mapInArrow(_summarize(k), _SUMMARY)
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows")).checkpoint()
    n = merged.where(F.col("item").isNull()).select("rows").first()
    n = (n[0] or 0) if n else 0
    return merged.where(
        F.col("item").isNotNull() & (F.col("est") >= F.lit(n * (min_share - error / 2.0)))
    ).select(F.col("item").alias(column), F.least(F.col("est"), F.lit(n)).cast("bigint").alias("est_mentions"))


def set_summaries(items: DataFrame, lg_entries: int = 16) -> DataFrame:
    """(name, summary): a theta sketch of the distinct ``item`` values of each ``name``; null items only name their set.

    Summaries of parts of a set merge to that of the whole. With 2 ** lg_entries entries the standard
    error of an estimate is about 1 / sqrt(entries), 0.4% by default.
    """
    return items.groupBy("name").agg(F.theta_sketch_agg("item", lg_entries).alias("summary"))


def set_overlaps(summaries: DataFrame, lg_entries: int = 16) -> DataFrame:
    """(list_a, list_b, shared, either): estimated sizes for every two sets, from their summaries alone."""
    listed = summaries.agg(F.array_sort(F.collect_list(F.struct("name", "summary"))).alias("s"))
    pairs = listed.select(F.explode(F.expr(
        "flatten(transform(s, (a, i) -> transform(slice(s, i + 2, size(s)), b -> named_struct('a', a, 'b', b))))")).alias("p"))
    either = F.theta_sketch_estimate(F.theta_union("p.a.summary", "p.b.summary", lg_entries))
    shared = F.theta_sketch_estimate(F.theta_intersection("p.a.summary", "p.b.summary"))
    return pairs.select(F.col("p.a.name").alias("list_a"), F.col("p.b.name").alias("list_b"),
                        F.least(shared, either).cast("long").alias("shared"), either.cast("long").alias("either"))
