"""A hash tree over a table, with a proof for every row: which rows were in a release, unchanged.

Rows are leaves, hashed by group (for example by source) into a subroot, and the
subroots into one root; every 16 neighbours become one node. The tree is walked by
time-forward processing: nodes are visited in the order of their labels (level,
then place), and a digest waits for its parent in a priority queue under the
parent's label. Spark's sorted shuffle is the external part of that queue. It hands
a task stretches of 256 neighbours, whose own queue holds two levels. The same walk
in reverse hands every node the siblings along its path to the root, down to the
leaves. No group, level or path is gathered in one task.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxedges.llm.ordered import numbered, whole_groups
from rxedges.session import Workspace

FANOUT = 16
LEVELS = 2
STRETCH = FANOUT ** LEVELS

PATH = "array<struct<before:string,after:string>>"
ARROW_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row's values: each is ``-`` if null, else its UTF-8 length, ``:`` and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and its proof (as kept by ``manifest``) lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _deliver_up(digests: list[str], size: int) -> tuple[dict[tuple[int, int], list[str]], str]:
    """Digests that each inner node of a stretch receives, by label, and the digest of the topmost node.

    ``size`` counts the neighbours in the whole level: where they end, so does the tree.
    """
    height = 0
    while size > 1 and height < LEVELS:
        size, height = -(-size // FANOUT), height + 1
    received: dict[tuple[int, int], list[str]] = {}
    if not height:
        return received, digests[0]
    queue = [((1, at // FANOUT), at, digest) for at, digest in enumerate(digests)]
    while queue:
        label = queue[0][0]
        mine = received[label] = []
        while queue and queue[0][0] == label:
            mine.append(heapq.heappop(queue)[2])
        top = _sha("".join(mine))
        level, at = label
        if level < height:
            heapq.heappush(queue, ((level + 1, at // FANOUT), at, top))
    return received, top


def _deliver_down(received: dict[tuple[int, int], list[str]], path: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The siblings from every leaf of a stretch up to the root, given those above the topmost node."""
    if not received:
        return [path]
    waiting = {next(reversed(received)): path}
    for level, at in reversed(received):
        above, digests = waiting.pop((level, at)), received[level, at]
        for k in range(len(digests)):
            waiting[level - 1, at * FANOUT + k] = [("".join(digests[:k]), "".join(digests[k + 1:])), *above]
    return [waiting[key] for key in sorted(waiting)]


def _up(batches):
    for table, borders in whole_groups(batches, ["tree", "stretch"]):
        digests, sizes = table["digest"].to_pylist(), table["size"].to_pylist()
        tops = [_deliver_up(digests[a:b], sizes[a])[1] for a, b in zip(borders, borders[1:])]
        first = table.take(pa.array(borders[:-1]))
        yield pa.RecordBatch.from_arrays(
            [first["tree"].combine_chunks(), first["stretch"].combine_chunks(),
             pa.array([-(-sizes[a] // STRETCH) for a in borders[:-1]], pa.int64()), pa.array(tops, pa.string())],
            names=["tree", "at", "size", "digest"])


def _grown(nodes: DataFrame, ws: Workspace, name: str) -> list[DataFrame]:
    """Tables of nodes (tree, at, size, digest) from ``nodes`` up to one node for each tree."""
    passes = [nodes]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        narrow = passes[-1].select("tree", F.floor(F.col("at") / STRETCH).alias("stretch"), "at", "size", "digest")
        dealt = narrow.repartition("tree", "stretch").sortWithinPartitions("tree", "stretch", "at")
        up = dealt.mapInArrow(_up, f"tree {nodes.schema['tree'].dataType.simpleString()}, at long, size long, digest string")
        passes.append(ws.write(up, f"{name}_{len(passes)}"))
        most = -(-most // STRETCH)
    return passes


def _with_paths(nodes: DataFrame, sent: DataFrame, kept: list[str], checked: str | None = None,
                keep_proofs: bool = True) -> DataFrame:
    """Columns ``kept`` of every node with ``subroot`` and its path, from the paths ``sent`` to the nodes above.

    With ``checked``, a column of digests: also the digest of the proof, and the root that the
    checked digest leads to.
    """
    own = [c for c in dict.fromkeys([*kept, *([checked] if checked else [])]) if c not in ("tree", "at")]
    rows = nodes.select("tree", F.floor(F.col("at") / STRETCH).alias("stretch"), "at", "size", "digest",
                        *[c for c in own if c != "digest"],
                        F.lit(None).cast("string").alias("subroot"), F.lit(None).cast(PATH).alias("path"))
    messages = sent.select("tree", F.col("at").alias("stretch"), F.lit(-1).cast("long").alias("at"), "subroot", "path")
    dealt = rows.unionByName(messages, allowMissingColumns=True).repartition("tree", "stretch").sortWithinPartitions(
        "tree", "stretch", "at")
    fields = [f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in kept] + ["subroot string"]
    fields += ["proof_sha256 string", "folded_root string"] if checked else []
    fields += [f"path {PATH}"] if keep_proofs else []

    def down(batches):
        for table, borders in whole_groups(batches, ["tree", "stretch"]):
            digests, sizes = table["digest"].to_pylist(), table["size"].to_pylist()
            claims = table[checked].to_pylist() if checked else None
            taken, subroots, paths, proofs, roots = [], [], [], [], []
            for a, b in zip(borders, borders[1:]):
                message = table["path"][int(a)].as_py()
                above = [(s["before"], s["after"]) for s in message]
                found = _deliver_down(_deliver_up(digests[a + 1:b], sizes[a + 1])[0], above)
                taken.extend(range(a + 1, b))
                subroots.extend([table["subroot"][int(a)].as_py()] * len(found))
                if checked:
                    for claim, path in zip(claims[a + 1:b], found):
                        proofs.append(_sha("".join(before + after for before, after in path)))
                        for before, after in path:
                            claim = _sha(before + claim + after)
                        roots.append(claim)
                if keep_proofs:
                    paths.extend([{"before": before, "after": after} for before, after in path] for path in found)
            rows = table.take(pa.array(taken, pa.int64()))
            columns = [rows[c].combine_chunks() for c in kept] + [pa.array(subroots, pa.string())]
            columns += [pa.array(proofs, pa.string()), pa.array(roots, pa.string())] if checked else []
            columns += [pa.array(paths, ARROW_PATH)] if keep_proofs else []
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [*kept, "subroot", *(["proof_sha256", "folded_root"] if checked else []), *(["path"] if keep_proofs else [])]
    return dealt.mapInArrow(down, ", ".join(fields))


def _sized(nodes: DataFrame, sizes: DataFrame) -> DataFrame:
    """``nodes`` with the number of rows of their tree."""
    return nodes.join(sizes.withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of"))).drop("of")


def manifest(rows: DataFrame, row_id: str, group: str, columns: list[str], checked: Column | None = None,
             keep_proofs: bool = False, ws: Workspace | None = None) -> DataFrame:
    """One row for each of ``rows``: its leaf, its group's subroot, the root, and what its proof shows.

    A leaf is the ``row_digest`` of ``columns``. In each group leaves follow ``row_id`` (null first;
    rows that tie by their digest), and groups follow their name (null first). ``checked`` is the digest of each row
    as found now, its leaf by default: ``folded_root`` is where that digest and the row's proof lead,
    and ``verified`` whether that is the root. ``proof_sha256`` is the digest of the proof, that is of all
    siblings from the leaf to the root; ``keep_proofs`` adds the proof itself, about a kilobyte a
    level, which ``folded`` can check without the table. An empty table gives no rows.
    """
    ws = ws or Workspace(rows.sparkSession)
    leaf = row_digest(columns)
    leaves = ws.write(rows.select(F.col(group).cast("string").alias("tree"), F.col(row_id).alias("row_id"), leaf.alias("digest"),
                                  (leaf if checked is None else checked).alias("checked")), "merkle_leaves")
    sizes = ws.write(leaves.groupBy("tree").agg(F.count("*").alias("size")), "merkle_sizes")
    placed = numbered(leaves, "tree", [F.col("row_id"), F.col("digest")], ws, "merkle_placed")
    passes = _grown(_sized(placed, sizes), ws, "merkle_up")

    subroots = passes[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest")
    of_all = numbered(subroots, "tree", [F.col("name")], ws, "merkle_subroots").withColumn("size", F.lit(sizes.count()))
    tops = _grown(of_all, ws, "merkle_top")
    top = tops[-1].select("digest").first()
    root = F.lit(top.digest if top else None).cast("string")

    sent = tops[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    for step, nodes in enumerate(reversed(tops[1:-1])):
        sent = ws.write(_with_paths(nodes, sent, ["tree", "at"]), f"merkle_top_down_{step}")
    named = _with_paths(tops[0], sent, ["name", "digest"])
    sent = ws.write(named.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"),
                                 F.col("digest").alias("subroot"), "path"), "merkle_named")
    for step, nodes in enumerate(reversed(passes[1:-1])):
        sent = ws.write(_with_paths(nodes, sent, ["tree", "at"]), f"merkle_down_{step}")
    found = _with_paths(passes[0], sent, ["row_id", "digest"], "checked", keep_proofs)
    return found.select(F.col("row_id").alias(row_id), F.col("digest").alias("leaf"), "subroot", root.alias("root"),
                        "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"),
                        *([F.col("path").alias("proof")] if keep_proofs else []))
