"""Near duplicates by SimHash fingerprints and a binary trie self-join.

A document's fingerprint has one bit for each of the 64 bits of its shingles'
XXH64 values: set if more than half of the shingles set it. Two documents are
linked if their fingerprints differ in at most ``max_distance`` bits.

Fingerprints that close must agree in at least one of ``max_distance + 1``
blocks of bits. So each distinct fingerprint is rotated once per block, and the
rotations that share the leading block form a trie below one node. In that trie
pairs of nodes are walked down together, adding up the bits in which their
paths differ; a pair over the budget is dropped with everything below it. Every
task returns a spanning forest of the links it found, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.llm.components import merge_roots
from rxedges.operators.components import connected_components
from rxedges.llm.ordered import free_name
from rxedges.session import Workspace, ship_code

BITS = 64
SHINGLE_SEED = 42
#: Node pairs expanded at once in a task, which bounds its memory.
FRONTIER = 200_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of one whole text; 0 for a text without words (or null).

    Words are runs of characters other than ASCII white space, A-Z in lower case.
    A text with fewer than ``words`` words has one shingle, its whole sequence.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    n = max(1, len(parts) - words + 1)
    ones = np.zeros(BITS, np.int64)
    digest, join = xxhash.xxh64_digest, b" ".join
    for at in range(0, n, 1 << 15):
        end = min(n, at + (1 << 15))
        columns = [parts[at + k: end + k] for k in range(min(words, len(parts)))]
        hashes = b"".join([digest(join(shingle), SHINGLE_SEED) for shingle in zip(*columns)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint), the fingerprint as a signed long, one per input row."""
    ship_code(docs.sparkSession)

    def work(batches):
        for batch in batches:
            ids, texts = batch.columns
            marks = np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(marks)], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(work, "doc_id long, fingerprint long")


def trie_links(values: np.ndarray, shared: int, budget: int) -> np.ndarray:
    """Root position of each of the sorted distinct ``values``, linked within ``budget`` bits.

    Only values that agree in their leading ``shared`` bits are compared.
    """
    n = len(values)
    root = np.arange(n)
    if n < 2:
        return root
    heads = np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(BITS - shared)) != 0]) if shared else np.array([0])
    ends = np.r_[heads[1:], n]
    many = ends - heads > 1
    heads, ends = heads[many], ends[many]
    stack = [(shared, heads, ends, heads, ends, np.zeros(len(heads), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        depth, a0, a1, b0, b1, diff = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack += [(depth, *(x[part] for x in (a0, a1, b0, b1, diff))) for part in (slice(half), slice(half, None))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(values[a] ^ values[b]) <= budget
            root = merge_roots(root, a[near], b[near])
            a0, a1, b0, b1, diff = (x[~single] for x in (a0, a1, b0, b1, diff))
        if not len(a0) or depth == BITS:
            continue
        if depth not in ones:
            bit = (values >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit.astype(np.int64))]
        count = ones[depth]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = a0 == b0
        children = [(a0, am, b0, bm, diff), (am, a1, bm, b1, diff), (a0, am, bm, b1, diff + 1),
                    (am[~same], a1[~same], b0[~same], bm[~same], diff[~same] + 1)]
        a0, a1, b0, b1, diff = (np.concatenate(x) for x in zip(*children))
        alive = (a1 > a0) & (b1 > b0) & (diff <= budget) & ~((a0 == b0) & (a1 - a0 == 1))
        if alive.any():
            stack.append((depth + 1, *(x[alive] for x in (a0, a1, b0, b1, diff))))
    return root


def near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4, group_rows: int = 20_000,
                    ws: Workspace | None = None) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per input row.

    ``component_id`` is the smallest doc_id reachable over links. Null texts and
    texts without words have fingerprint zero and link like any other. Rows that
    repeat a doc_id are fingerprinted one by one and belong together. A null
    doc_id is kept with a null component. Columns other than doc_id and text are
    ignored.
    """
    spark = docs.sparkSession
    ws = ws or Workspace(spark)
    marks = ws.write(fingerprints(docs, words), "fingerprints")
    distinct = ws.write(marks.where("doc_id is not null").groupBy("fingerprint")
                        .agg(F.min("doc_id").alias("vertex")), "distinct_fingerprints")
    members = _linked(distinct, max_distance, group_rows, ws)
    classes = (distinct.join(members, distinct["vertex"] == members["id"], "left")
               .select("fingerprint", F.coalesce("component", "vertex").alias("component_id")))
    return (marks.join(classes, "fingerprint", "left")
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))


def _linked(distinct: DataFrame, max_distance: int, group_rows: int, ws: Workspace) -> DataFrame:
    """Rows (id, component) for every vertex with a link, from distinct rows (fingerprint, vertex)."""
    blocks = max_distance + 1
    starts = [BITS * k // blocks for k in range(blocks + 1)]
    shared = min(b - a for a, b in zip(starts, starts[1:]))
    turned = [F.struct(F.lit(k).alias("turn"),
                       F.shiftleft("fingerprint", s).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - s)
                                                               if s else F.lit(0)).alias("value"))
              for k, s in enumerate(starts[:-1])]
    rotated = (distinct.select("vertex", F.explode(F.array(*turned)).alias("t")).select("vertex", "t.*")
               .withColumn("node", F.shiftrightunsigned("value", BITS - shared)))
    # Small nodes share a group; a node too large for one is dealt over parts, and every two parts meet.
    groups = -(-distinct.count() * blocks // group_rows)
    large = (rotated.groupBy("turn", "node").count().where(F.col("count") > group_rows)
             .select("turn", "node", F.ceil(F.col("count") / group_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = (rotated.join(large, ["turn", "node"], "left").withColumn("part", F.coalesce(part, F.lit(0)))
             .withColumn("other", other)
             .withColumn("bucket", F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("node"), F.lit(max(1, groups))))
                         .otherwise(-1 - F.col("node")))
             .select("turn", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "value", "vertex"))

    def work(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        vertex = pdf["vertex"].to_numpy()[order]
        root = trie_links(values[order], shared, max_distance)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": vertex[linked], "b": vertex[root[linked]]})

    links = dealt.groupBy("turn", "bucket", "low", "high").applyInPandas(work, "a long, b long")
    return connected_components(links, ws)


def keep_one_per_group(docs: DataFrame, words: int = 4, max_distance: int = 4, group_rows: int = 20_000) -> DataFrame:
    """The input rows without near duplicates: of each linked group one row stays, with the smallest doc_id.

    All columns stay as they are. Only texts decide what is linked: different texts
    that share a doc_id both stay, and copies without a doc_id are reduced to one.
    """
    ws = Workspace(docs.sparkSession)
    marks = ws.write(fingerprints(docs, words), "fingerprints")
    distinct = ws.write(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
                        .withColumn("vertex", F.col("fingerprint")), "distinct_fingerprints")
    members = _linked(distinct.select("fingerprint", "vertex"), max_distance, group_rows, ws)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")).alias("first")
    leaders = (distinct.join(members, distinct["vertex"] == members["id"], "left")
               .groupBy(F.coalesce("component", "vertex").alias("component")).agg(first).select("first.*"))
    repeated = (marks.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                .select("doc_id", F.lit(True).alias("repeated")))
    leaders = ws.write(leaders.join(repeated, "doc_id", "left")
                       .select(F.col("doc_id").alias("kept_id"), F.col("fingerprint").alias("kept_mark"),
                               (F.col("unnamed") | F.coalesce("repeated", F.lit(False))).alias("unclear")), "kept")
    clear = leaders.where("not unclear")
    kept = docs.join(clear, docs["doc_id"] == clear["kept_id"], "left_semi")
    unclear = leaders.where("unclear").drop("unclear")
    if unclear.isEmpty():
        return kept
    # Where the id does not tell a row from others, its fingerprint does.
    mark = F.pandas_udf(lambda texts: pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)),
                        "long")
    rows = docs.where(docs["doc_id"].isNull()).unionByName(
        docs.join(unclear, docs["doc_id"] == unclear["kept_id"], "left_semi"))
    own = free_name(docs, "fingerprint")
    rows = rows.withColumn(own, mark(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    chosen = rows.join(unclear, rows["doc_id"].eqNullSafe(unclear["kept_id"]) & (rows[own] == unclear["kept_mark"]), "left_semi")
    return kept.unionByName(chosen.dropDuplicates(["doc_id", own]).drop(own))
