"""Connected components of a link table, by alternating star contraction.

Each pass is two grouped minima and two joins. A hub with many links is
combined before the shuffle in the minima. They are written before they are
joined, since Spark splits a hub's rows in a join only if neither side is still
being grouped. No vertex's neighbours are ever gathered in one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.session import Workspace


def connected_components(links: DataFrame, ws: Workspace, name: str = "components") -> DataFrame:
    """Rows (id, component) for every id that has a link; component is its smallest reachable id.

    ``links`` has columns ``a`` and ``b``, both long or both text. Links of an id to itself, repeated
    links and links with a null end are ignored. Every pass is written to the
    workspace, so lineage stays short and a lost executor repeats one pass only.
    """
    def canonical(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()

    edges = ws.write(canonical(links), f"{name}_0")
    before = _digest(edges)
    step = 0
    while before[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = ws.write(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
                         f"{name}_{step}_least")
        large = ws.write(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                         .distinct(), f"{name}_{step}_large")
        root = ws.write(large.groupBy("u").agg(F.min("v").alias("m")), f"{name}_{step}_root")
        small = large.join(root, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = ws.write(small.unionByName(root.select("u", F.col("m").alias("v"))).distinct(), f"{name}_{step}")
        after = _digest(edges)
        if after == before:
            break
        before = after
    found = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return found.unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
