"""Exact top-k search by inner product, as a Voronoi join of queries and data.

Data rows belong to the cell of their nearest pivot, queries to the group of
their nearest query pivot. A query can find nothing better in a cell than its
product with the pivot plus its own norm times a row's distance from the pivot.
Compared with the k-th best score that the query has among the pivots alone,
that gives for every query group and cell the distance from which rows can
matter. Only those rows are sent to the group and scored there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxedges.llm.vectors import usable
from rxedges.session import Workspace, ship_code

#: Doubles are exact for integers up to here.
EXACT = 2.0 ** 53


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products of the rows of two integer matrices."""
    most = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if most < EXACT:
        return np.rint(left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, pivots: int = 64,
          group_queries: int = 500, block_rows: int = 5_000, max_groups: int = 1_024,
          ws: Workspace | None = None) -> DataFrame:
    """The ``k`` best rows for each query: (query_id, rank, vec_id, score), rank from 1.

    ``vectors`` has vec_id and embedding; components count as floor(scale * x) and
    a score is the inner product of these integers. Queries are the rows for which
    ``is_query`` holds; all rows but the query's own are candidates. Ties go to the
    smaller vec_id, and a query with fewer than ``k`` candidates gets all. Vectors
    that are null or empty, hold nulls or non-finite numbers or have no id take no
    part, and vectors of different lengths are not compared. Rows that repeat a
    vec_id are candidates one by one; as queries they count once. Scores must fit
    into a long.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    ws = ws or Workspace(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = ws.write(vectors.where(usable() & F.col("vec_id").isNotNull())
                    .select(F.col("vec_id").cast("long"), whole.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")),
                    "whole_vectors")
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "v").dropDuplicates(["query_id"])
    n_rows, n_queries = rows.count(), queries.count()
    shuffled = F.xxhash64("vec_id")
    cells = _matrices(rows.orderBy(shuffled, "vec_id").limit(pivots).select("vec_id", "v").collect())
    asked = rows.where("asks").orderBy(shuffled, "vec_id").limit(min(max_groups, -(-n_queries // group_queries)))
    heads = _matrices(asked.select("vec_id", "v").collect())
    # A group can still be large when queries are alike, so groups are also dealt over parts.
    parts = 1 + n_queries // (max_groups * group_queries)
    blocks = max(1, -(-n_rows // block_rows))

    def by_length(pdf: pd.DataFrame):
        """Rows of equal vector length, with their matrix, in slices of bounded size."""
        for length, same in pdf.groupby(pdf["v"].map(len)):
            for at in range(0, len(same), 2_000):
                some = same.iloc[at: at + 2_000]
                yield length, some, np.stack(some["v"].to_numpy())

    def nearest(values: np.ndarray, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest row of ``to`` and the distance from it."""
        values, to = values.astype(np.float64), to.astype(np.float64)
        at = ((to ** 2).sum(1) - 2 * values @ to.T).argmin(1)
        return at, np.linalg.norm(values - to[at], axis=1)

    def group(batches):
        """Queries with their group and, per cell, the distance from which its rows matter."""
        for pdf in batches:
            for length, some, values in by_length(pdf):
                head = heads[length][1] if length in heads else values[:1]
                ids, pivot = cells.get(length, (np.zeros(0, np.int64), np.zeros((0, length), np.int64)))
                score = products(values, pivot).astype(np.float64)
                other = np.where(some["query_id"].to_numpy()[:, None] == ids, -np.inf, score)
                known = np.sort(other, 1)[:, -k] if len(ids) >= k else np.full(len(some), -np.inf)
                norm = np.linalg.norm(values.astype(np.float64), axis=1)
                with np.errstate(divide="ignore", invalid="ignore"):
                    reach = (known[:, None] - score) / norm[:, None]
                # A hair less, for rounding; a zero query has no bound.
                reach = np.where(np.isfinite(reach), reach - 1e-9 * np.abs(reach) - 1e-6, -np.inf)
                if not len(ids):
                    # A length without pivots is one cell, of which every row matters.
                    reach = np.full((len(some), 1), -np.inf)
                yield pd.DataFrame({"query_id": some["query_id"], "v": some["v"], "length": length,
                                    "grp": nearest(values, head)[0].astype(np.int32), "reach": list(reach)})

    grouped = ws.write(queries.mapInPandas(group, "query_id long, v array<long>, length int, grp int, reach array<double>")
                       .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")), "query_groups")
    bounds: dict[int, tuple[list, list]] = {}
    for r in (grouped.select("length", "grp", F.posexplode("reach").alias("cell", "reach"))
              .groupBy("length", "grp", "cell").agg(F.min("reach").alias("reach"))
              .groupBy("length", "grp").agg(F.sort_array(F.collect_list(F.struct("cell", "reach"))).alias("cells"))
              .collect()):
        own = bounds.setdefault(r["length"], ([], []))
        own[0].append(r["grp"])
        own[1].append([c["reach"] for c in r["cells"]])
    bounds = {n: (np.array(g), np.array(reach)) for n, (g, reach) in bounds.items()}
    shared = spark.sparkContext.broadcast(bounds)

    def send(batches):
        """Each data row once for every query group that it can matter to."""
        for pdf in batches:
            for length, some, values in by_length(pdf):
                if length not in shared.value:
                    continue
                groups, reach = shared.value[length]
                cell, far = (nearest(values, cells[length][1]) if length in cells
                             else (np.zeros(len(some), np.int64), np.zeros(len(some))))
                row, to = np.nonzero(far[:, None] >= reach[:, cell].T)
                yield pd.DataFrame({"grp": groups[to], "length": length, "vec_id": some["vec_id"].to_numpy()[row],
                                    "v": some["v"].to_numpy()[row]})

    every_part, every_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, blocks))
    data = (rows.select("vec_id", "v").mapInPandas(send, "grp int, length int, vec_id long, v array<long>")
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every_part))
    asking = grouped.select("length", "grp", "part", "query_id", "v").withColumn("block", every_block)
    keys = ["length", "grp", "part", "block"]

    def solve(ask: pd.DataFrame, have: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        if len(ask) and len(have):
            have = have.sort_values("vec_id")
            ids, values = have["vec_id"].to_numpy(), np.stack(have["v"].to_numpy())
            for at in range(0, len(ask), 500):
                some = ask.iloc[at: at + 500]
                score = products(np.stack(some["v"].to_numpy()), values)
                for query, own in zip(some["query_id"], score):
                    free = np.flatnonzero(ids != query)
                    best = free[np.argsort(-own[free], kind="stable")[:k]]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": own[best]}))
        return pd.concat(out)

    found = (asking.groupBy(*keys).cogroup(data.groupBy(*keys))
             .applyInPandas(solve, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrices(rows: list) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a bounded sample, by vector length."""
    out: dict[int, tuple[list, list]] = {}
    for r in rows:
        ids, values = out.setdefault(len(r["v"]), ([], []))
        ids.append(r["vec_id"])
        values.append(r["v"])
    return {n: (np.array(ids, np.int64), np.array(values, np.int64)) for n, (ids, values) in out.items()}
