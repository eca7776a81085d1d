"""Near duplicates among embedding vectors.

Spherical k-means splits the vectors of each label into cells, and blocked cosine
products compare within cells. A vector also visits every cell whose border it
lies near, so that close pairs on two sides of a border meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxedges.llm.components import merge_roots
from rxedges.operators.components import connected_components
from rxedges.llm.sampling import drawn
from rxedges.session import Workspace, ship_code


def usable(vector: str = "embedding") -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def spherical_kmeans(unit: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of ``cells`` cells of unit vectors, started from evenly spaced rows."""
    centers = unit[np.linspace(0, len(unit) - 1, cells).astype(int)].copy()
    for _ in range(rounds):
        home = (unit @ centers.T).argmax(1)
        sums = np.zeros_like(centers)
        np.add.at(sums, home, unit)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centers)
    return centers


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, margin: float | None = None, cell_rows: int = 2_000,
                    sample_rows: int = 20_000, max_cells: int = 1_024, ws: Workspace | None = None) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors link if their labels are equal and their cosine in double
    precision is at least ``min_cosine``. Null or zero vectors, those that hold
    nulls or non-finite numbers, those of different lengths and rows with a null
    label or id have no links. Equal vectors are compared once and counted as
    often as they occur.

    ``margin`` is how far, as a distance between unit vectors, a vector may lie
    from a cell's border and still visit that cell. None stands for half the
    distance of the loosest link, with which every link is found. A smaller margin
    sends fewer copies and loses links: only pairs no further apart than twice the
    margin are sure to meet, and vectors that vary in few directions have many
    looser links across borders.
    Centroids are fitted on about ``sample_rows`` vectors, chosen by a hash of the id.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    ws = ws or Workspace(spark)
    if margin is None:
        margin = float(np.sqrt(2 - 2 * min_cosine)) / 2 + 1e-9
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    fit_for = usable() & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = ws.write(rows.where(fit_for).groupBy("label", "embedding")
                        .agg(F.min("vec_id").alias("vertex"), F.count("*").alias("copies")), "distinct_vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    cells = min(max_cells, -(-largest // cell_rows) or 1)
    some = distinct.where(drawn("vertex", sample_rows / max(1, distinct.count()))) if cells > 1 else distinct.limit(1)
    sample = [np.array(r[0]) for r in some.select("embedding").collect()]
    length = max(map(len, sample), default=1)
    unit = np.array([v / np.linalg.norm(v) for v in sample if len(v) == length]).reshape(-1, length)
    cells = min(cells, max(1, len(unit)))
    centers = spherical_kmeans(unit, cells) if cells > 1 else np.zeros((1, length))
    apart = np.linalg.norm(centers[:, None] - centers[None], axis=2)

    def visit(batches):
        for pdf in batches:
            visited = [[0]] * len(pdf)
            if cells > 1:
                sizes = pdf["embedding"].map(len).to_numpy()
                for at in np.array_split(np.flatnonzero(sizes == length), 1 + len(pdf) // 4_000):
                    if not len(at):
                        continue
                    values = np.stack(pdf["embedding"].to_numpy()[at])
                    near = values @ centers.T / np.linalg.norm(values, axis=1, keepdims=True)
                    home = near.argmax(1)
                    beyond = near[np.arange(len(at)), home][:, None] - near
                    for k, h, row in zip(at, home, beyond <= margin * apart[home]):
                        row[h] = False
                        visited[k] = [int(h), *np.flatnonzero(row).tolist()]
            yield pdf.assign(cells=visited)

    kind = vectors.schema["label"].dataType.simpleString()
    spread = (distinct.mapInPandas(visit, f"label {kind}, embedding array<double>, vertex long, copies long, cells array<int>")
              .withColumn("cell", F.explode("cells")))
    spread = ws.write(spread, "cells")
    # Each cell compares its own vectors with one another and with the visitors, never
    # visitors among themselves. Both are dealt over parts, the cell's own first.
    own = F.col("cell") == F.col("cells")[0]
    parts = (spread.groupBy("label", "cell").agg(F.ceil(F.count_if(own) / cell_rows).cast("int").alias("own_parts"),
                                                 F.ceil(F.count_if(~own) / cell_rows).cast("int").alias("guest_parts"))
             .where("own_parts > 0"))
    chance, own_parts, guest_parts = F.xxhash64("vertex"), F.col("own_parts"), F.col("guest_parts")
    dealt = (spread.join(parts, ["label", "cell"])
             .withColumn("part", F.when(own, F.pmod(chance, own_parts))
                         .otherwise(own_parts + F.pmod(chance, F.greatest(guest_parts, F.lit(1)))).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), own_parts - 1 + F.when(own, guest_parts).otherwise(0))))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, same in pdf.groupby(pdf["embedding"].map(len)):
            out.append(_compare(same, min_cosine))
        return pd.concat(out)

    found = ws.write(dealt.groupBy("label", "cell", "low", "high")
                     .applyInPandas(compare, "vertex long, links long, root long"), "links")
    members = connected_components(found.select(F.col("vertex").alias("a"), F.col("root").alias("b")), ws)
    links = found.groupBy("vertex").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "vertex", "left").join(members, distinct["vertex"] == members["id"], "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"),
                       F.coalesce("component", "vertex").alias("c")))
    keyed = rows.withColumn("label", F.when(fit_for, F.col("label")))
    component = F.coalesce("c", "vec_id")
    return (keyed.join(classes, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def _compare(pdf: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links among the rows of one block: how many each vertex has here, and its smallest connected vertex."""
    pdf = pdf.sort_values("vertex")
    cell, low, high = (int(pdf[c].iloc[0]) for c in ("cell", "low", "high"))
    unit = np.stack(pdf["embedding"].to_numpy())
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    vertex, copies, part = (pdf[c].to_numpy() for c in ("vertex", "copies", "part"))
    visits = pdf["cells"].to_numpy()
    width = max(map(len, visits))
    cells = np.array([[*v, *[-1] * (width - len(v))] for v in visits])
    home = cells[:, 0]
    links, root = np.zeros(len(pdf), np.int64), np.arange(len(pdf))
    for at in range(0, len(pdf), 1_000):
        a, b = np.nonzero(unit[at: at + 1_000] @ unit.T >= min_cosine)
        a += at
        use = (a < b) & ((low == high) | (part[a] != part[b]))
        a, b = a[use], b[use]
        # A pair that meets in the homes of both counts in the one with the smaller number.
        in_a = np.where((cells[b] == home[a][:, None]).any(1), home[a], np.iinfo(np.int64).max)
        in_b = np.where((cells[a] == home[b][:, None]).any(1), home[b], np.iinfo(np.int64).max)
        here = np.minimum(in_a, in_b) == cell
        a, b = a[here], b[here]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = merge_roots(root, a, b)
    linked = links > 0
    return pd.DataFrame({"vertex": vertex[linked], "links": links[linked], "root": vertex[root[linked]]})
