"""The disease hierarchy: filtering, fan-out, reachability and downfill.

The hierarchy is the distinct set of ``biolink:subclass_of`` edges whose ends
are both MONDO ids; ``object`` is the parent and ``subject`` the child.

Which diseases lie below which is computed once for a hierarchy and stored;
downfill, descendants and depths are then joins with that table. It is built by
doubling: each round joins known paths end to end, so paths of any length take
a logarithm of rounds. Each round is written as Parquet, so lineage never
grows. Cycles end because only shorter paths count as news.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rxedges.session import PublishedTables, Workspace

SUBCLASS = "biolink:subclass_of"
DISEASE = "biolink:Disease"
ROOT = "MONDO:0005000"
MAX_ROUNDS = 10_000


def filter_edges(edges: DataFrame) -> DataFrame:
    """Subclass rows whose subject and object both contain 'MONDO' (repeats kept)."""
    return edges.where(
        (F.col("predicate") == SUBCLASS) & F.col("subject").contains("MONDO") & F.col("object").contains("MONDO")
    )


def filter_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("category") == DISEASE)


def hierarchy(edges: DataFrame) -> DataFrame:
    """Distinct (parent, child) pairs of the disease hierarchy."""
    return filter_edges(edges).select(F.col("object").alias("parent"), F.col("subject").alias("child")).distinct()


def fanout(h: DataFrame) -> DataFrame:
    """(node, children): distinct children of every node that has any."""
    return h.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"))


def ontology_children(h: DataFrame) -> DataFrame:
    counts = fanout(h).withColumnRenamed("node", "parent").withColumnRenamed("children", "fanout")
    return h.join(counts, "parent").select("parent", "child", "fanout")


def hub_nodes(h: DataFrame, nodes: DataFrame, min_children: int = 100) -> DataFrame:
    hubs = fanout(h).where(F.col("children") >= min_children)
    names = nodes.select(F.col("id").alias("node"), F.col("name").alias("label"))
    return hubs.join(names, "node", "left").select(F.col("node").alias("id"), "children", "label")


def dangling_edges(h: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each edge end missing from the node table, with its role and edge count."""
    ends = h.select(F.col("child").alias("id"), F.lit("child").alias("role")).unionAll(
        h.select(F.col("parent").alias("id"), F.lit("parent").alias("role"))
    )
    known = nodes.select("id").distinct()
    return ends.join(known, "id", "left_anti").groupBy("id", "role").agg(F.count(F.lit(1)).alias("edges"))


def closure(edges: DataFrame) -> DataFrame:
    """(src, node, depth) for every node reachable from src over ``edges`` (parent, child); depth is the least number of steps."""
    ws = Workspace(edges.sparkSession)
    size = None
    step = edges.select(F.col("parent").alias("src"), F.col("child").alias("node"), F.lit(1).alias("depth")).distinct()
    for number in range(MAX_ROUNDS):
        seen = Observation()
        # Paths are never lost, only added or shortened, so equal sums mean that nothing changed.
        paths = ws.write(step.observe(seen, F.count("*").alias("paths"), F.sum("depth").alias("steps")), f"paths_{number}")
        if seen.get == size:
            return paths
        size = seen.get
        onward = paths.select(F.col("src").alias("node"), F.col("node").alias("end"), F.col("depth").alias("more"))
        longer = paths.join(onward, "node").select("src", F.col("end").alias("node"), (F.col("depth") + F.col("more")).alias("depth"))
        step = paths.unionByName(longer).groupBy("src", "node").agg(F.min("depth").alias("depth"))
    raise RuntimeError(f"paths kept changing over {MAX_ROUNDS} rounds")


def expandable_edges(h: DataFrame, max_children: int) -> DataFrame:
    """The edges of parents with at most ``max_children`` children."""
    return h.join(fanout(h).where(F.col("children") <= max_children).select(F.col("node").alias("parent")), "parent", "left_semi")


def stored_closure(edges: DataFrame) -> DataFrame:
    """The closure of ``edges``, built once: later runs over equal edges read the stored table."""
    content = edges.distinct().agg(F.count("*"), F.bit_xor(F.xxhash64("parent", "child")), F.sum(F.hash("parent", "child"))).first()
    name = "closure_" + "_".join(str(part or 0) for part in content)
    tables = PublishedTables(edges.sparkSession, "disease hierarchies")
    stored = tables.latest(name)
    return stored if stored is not None else tables.replace(closure(edges), name)


def descendants(queries: DataFrame, below: DataFrame) -> DataFrame:
    """(ancestor, descendant, depth) for each query id, no fan-out limit; ``below`` is the hierarchy's closure."""
    return below.join(queries.select(F.col("id").alias("src")).distinct(), "src").select(
        F.col("src").alias("ancestor"), F.col("node").alias("descendant"), "depth")


def ontology_depth(below: DataFrame, root: str = ROOT) -> DataFrame:
    """Least depth of every node below ``root``, itself included."""
    start = below.sparkSession.createDataFrame([(root, 0)], "id string, depth int")
    return start.unionByName(below.where((F.col("src") == root) & (F.col("node") != root)).select(F.col("node").alias("id"), "depth"))


def cycle_candidates(h: DataFrame) -> DataFrame:
    """Edges left after repeatedly removing edges that start at a source or end at a sink.

    Every edge on a cycle survives; the loop shrinks the graph to the cyclic
    core plus the paths between cycles.
    """
    current = h.checkpoint()
    size = current.count()
    for _ in range(MAX_ROUNDS):
        has_parent = current.select(F.col("child").alias("parent")).distinct()
        has_child = current.select(F.col("parent").alias("child")).distinct()
        trimmed = current.join(has_parent, "parent", "left_semi").join(has_child, "child", "left_semi")
        trimmed = trimmed.select("parent", "child").checkpoint()
        new_size = trimmed.count()
        if new_size == size:
            return trimmed
        current, size = trimmed, new_size
    raise RuntimeError("cycle trimming did not converge")


def ontology_cycles(h: DataFrame) -> DataFrame:
    """Nodes that are their own ancestors, with the shortest cycle length."""
    return closure(cycle_candidates(h)).where(F.col("src") == F.col("node")).select(
        F.col("src").alias("id"), F.col("depth").alias("cycle_length"))


def disease_labels(nodes: DataFrame) -> DataFrame:
    """(disease_id, disease_label) from disease nodes of category biolink:Disease."""
    return filter_nodes(nodes).select(F.col("id").alias("disease_id"), F.col("name").alias("disease_label"))


def downfill(edges: DataFrame, below: DataFrame, nodes: DataFrame) -> DataFrame:
    """Copy each (drug, disease) row to the disease's descendants, marked inferred.

    ``below`` is the closure of the edges to follow: for a fan-out limit, those of
    parents within it, so that nodes beyond it are reached but not expanded. Reached
    nodes that are already asserted for the drug keep their asserted row.
    Inferred rows carry the drug id and label, the node's disease label and
    false flags; every other column is null.
    """
    asserted = edges.select("drug_id", "drug_label", "disease_id")
    reached = (
        asserted.join(below.select(F.col("src").alias("disease_id"), F.col("node").alias("reached")), "disease_id")
        .groupBy("drug_id", F.col("reached").alias("disease_id"))
        .agg(F.min("drug_label").alias("drug_label"))
        .join(asserted.select("drug_id", "disease_id").distinct(), ["drug_id", "disease_id"], "left_anti")
        .join(disease_labels(nodes), "disease_id", "left")
    )
    extra = [c for c in edges.columns if c not in ("drug_id", "drug_label", "disease_id", "disease_label")]
    types = dict(edges.dtypes)
    fill = [
        (F.lit(False) if types[c] == "boolean" else F.lit(None).cast(types[c])).alias(c) for c in extra
    ]
    inferred = reached.select("drug_id", "drug_label", "disease_id", "disease_label", *fill)
    inferred = inferred.withColumn("inferred", F.lit(True))
    return (
        edges.withColumn("inferred", F.lit(False))
        .unionByName(inferred)
        .select(*edges.columns, "inferred")
    )


def path_walk(seeds: DataFrame, h: DataFrame, nodes: DataFrame, max_seed_children: int = 2,
              max_children: int = 2) -> DataFrame:
    """Every simple path from each seed: (seed_id, reached_id, path_ids, path_labels).

    path_labels are the lower-cased names of the nodes from the seed up to the
    reached node's parent. A node with more than ``max_children`` children is
    emitted but not expanded; the seed itself must have at most
    ``max_seed_children``. One row per path, so diamonds give several rows.
    """
    counts = fanout(h)
    names = nodes.select(F.col("id").alias("node"), F.lower("name").alias("lname"))
    edges = h.select(F.col("parent").alias("node"), "child")
    start = (
        seeds.select(F.col("seed_id")).distinct()
        .join(counts.where(F.col("children") <= max_seed_children).select(F.col("node").alias("seed_id")),
              "seed_id", "left_semi")
        .select("seed_id", F.col("seed_id").alias("node"),
                F.array().cast("array<string>").alias("path_ids"),
                F.array().cast("array<string>").alias("path_labels"))
    )
    expandable = counts.where(F.col("children") <= max_children).select("node")
    levels: list[DataFrame] = []
    frontier = start
    for depth in range(1, MAX_ROUNDS + 1):
        if depth > 1:
            frontier = frontier.join(expandable, "node", "left_semi")
        step = (
            frontier.join(names, "node", "left")
            .join(edges, "node")
            .where(~F.array_contains(F.col("path_ids"), F.col("child")) & (F.col("child") != F.col("node")))
            .select(
                "seed_id", F.col("child").alias("node"),
                F.concat("path_ids", F.array("node")).alias("path_ids"),
                F.concat("path_labels", F.array("lname")).alias("path_labels"),
            )
            .checkpoint()
        )
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    else:
        raise RuntimeError(f"path walk did not finish within {MAX_ROUNDS} rounds")
    empty = start.limit(0)
    paths = reduce(DataFrame.unionByName, levels, empty)
    return paths.select("seed_id", F.col("node").alias("reached_id"), "path_ids", "path_labels")


def downfill_with_path(edges: DataFrame, h: DataFrame, nodes: DataFrame, max_seed_children: int = 2,
                       max_children: int = 2) -> DataFrame:
    """One row per (drug, seed disease, path) to each node reached, with the ancestor label chain."""
    seeds = edges.select(F.col("disease_id").alias("seed_id"))
    paths = path_walk(seeds, h, nodes, max_seed_children, max_children)
    names = nodes.select(F.col("id").alias("reached_id"), F.col("name").alias("reached_label"))
    pairs = edges.select("drug_id", F.col("disease_id").alias("seed_id"))
    return pairs.join(paths, "seed_id").join(names, "reached_id", "left").select(
        "drug_id", "seed_id", "reached_id", "reached_label", F.array_join("path_labels", "-->").alias("path_labels")
    )


def drugs_for_disease(queries: DataFrame, below: DataFrame, indications: DataFrame) -> DataFrame:
    """Per query disease: every drug indicated for it or any subclass (no fan-out limit)."""
    q = queries.select(F.col("id").alias("query")).distinct()
    lower = descendants(q.select(F.col("query").alias("id")), below).select(
        F.col("ancestor").alias("query"), F.col("descendant").alias("disease_id")
    )
    scope = q.select("query", F.col("query").alias("disease_id")).unionByName(lower).distinct()
    hits = scope.join(indications.select("drug_id", "disease_id"), "disease_id")
    return hits.groupBy("query", "drug_id").agg(
        (~F.bool_or(F.col("disease_id") == F.col("query"))).alias("via_subclass")
    ).select(F.col("query").alias("disease_id"), "drug_id", "via_subclass")


# SQL over the input tables stating the same results, used to test the jobs above.
_HIERARCHY_SQL = """
SELECT DISTINCT object AS parent, subject AS child FROM disease_edges
WHERE predicate = 'biolink:subclass_of' AND contains(subject, 'MONDO') AND contains(object, 'MONDO')
"""

ONTOLOGY_FILTER_SQL = """
SELECT subject, predicate, object, knowledge_source FROM disease_edges
WHERE predicate = 'biolink:subclass_of' AND contains(subject, 'MONDO') AND contains(object, 'MONDO')
"""

ONTOLOGY_CHILDREN_SQL = f"""
WITH h AS ({_HIERARCHY_SQL})
SELECT parent, child, count(*) OVER (PARTITION BY parent) AS fanout FROM h
"""

HUB_NODES_SQL = f"""
WITH h AS ({_HIERARCHY_SQL})
SELECT parent AS id, count(*) AS children, any_value(n.name) AS label
FROM h LEFT JOIN disease_nodes n ON n.id = h.parent
GROUP BY parent HAVING count(*) >= 100
"""

DANGLING_ONTOLOGY_EDGES_SQL = f"""
WITH h AS ({_HIERARCHY_SQL}),
ends AS (SELECT child AS id, 'child' AS role FROM h UNION ALL SELECT parent, 'parent' FROM h)
SELECT id, role, count(*) AS edges FROM ends
WHERE id NOT IN (SELECT id FROM disease_nodes)
GROUP BY id, role
"""
