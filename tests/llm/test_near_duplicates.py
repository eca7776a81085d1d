"""SimHash groups, vector groups and top-k search against brute force."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rxedges.llm import queries, search, simhash, vectors

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def texts(count=120, seed=5):
    """Made-up word sequences, some of them near copies of earlier ones."""
    rng = np.random.default_rng(seed)
    out = []
    for k in range(count):
        if k % 3 == 2:
            words = out[rng.integers(len(out))].split()
            words[rng.integers(len(words))] = "changed"
        else:
            words = list(rng.choice(WORDS, 150))
        out.append(" ".join(words))
    return out


def plain_fingerprint(text):
    words = (text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, linked):
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


@pytest.mark.parametrize("group_rows", [20_000, 40])
def test_simhash_groups(spark, group_rows):
    rows = [*enumerate(texts()), (900, None), (901, ""), (902, " \n"), (903, "Two Words"), (904, "two words"), (904, "two words")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(frame, group_rows=group_rows).collect()
    marks = {i: plain_fingerprint((t or "").lower()) for i, t in rows}
    assert len(found) == len(rows)
    assert all(r.fingerprint % 2**64 == marks[r.doc_id] for r in found)
    want = smallest_reachable(marks, [(a, b) for a in marks for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4])
    assert {r.doc_id: r.component_id for r in found} == want
    assert len(set(want.values())) < len(want) - 10


def test_trie_finds_every_close_pair():
    rng = np.random.default_rng(1)
    start = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flipped = start ^ (np.uint64(1) << rng.integers(0, 50, 300).astype(np.uint64))
    values = np.unique(np.r_[start, flipped])
    root = simhash.trie_links(values, 0, 2)
    for a in range(len(values)):
        near = np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 2)
        assert (root[near] == root[a]).all()
    assert len(np.unique(root)) == 300


def test_keep_one_per_group(spark):
    frame = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "q r s t u v"), (3, "q r s t u v"), (None, "z")],
                                  "doc_id long, text string")
    kept = simhash.keep_one_per_group(frame)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]
    assert kept.columns == frame.columns
    assert simhash.keep_one_per_group(frame.limit(0)).count() == 0


def test_rows_are_kept_by_text_where_ids_repeat_or_lack(spark):
    rows = [(1, "a b c d e"), (1, "q r s t u v"), (2, "q r s t u v"), (None, "m n o p"), (None, "m n o p"), (None, "a b c d e"),
            (3, "f g h i j")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [
        ("a b c d e", 1), ("f g h i j", 3), ("m n o p", None), ("q r s t u v", 1)]


def made_vectors(count=150, size=16, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(count):
        v = rng.normal(size=size) if k % 2 == 0 else np.array(rows[rng.integers(len(rows))][1]) + rng.normal(size=size) * 0.08
        rows.append((k, [float(x) for x in v], k % 3))
    odd = [(900, None, 1), (901, [0.0] * size, 1), (902, [float("nan")] * size, 1), (903, [None] + [1.0] * (size - 1), 1),
           (904, rows[0][1], None), (905, rows[0][1], rows[0][2]), (906, [1.0, 2.0], 1), (907, [], 1)]
    return rows + odd


@pytest.mark.parametrize("cell_rows", [2_000, 20])
def test_vector_groups(spark, cell_rows):
    rows = made_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vectors.near_duplicates(frame, margin=None, cell_rows=cell_rows).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    linked = [(a, b) for a, (u, m) in usable.items() for b, (v, n) in usable.items()
              if a != b and m == n and len(u) == len(v) and u @ v >= 0.93]
    reach = smallest_reachable([r[0] for r in rows], linked)
    count = {i: sum(a == i for a, _ in linked) for i in reach}
    assert got == {i: (count[i], reach[i], reach[i] == i) for i in reach}
    assert linked


def test_vector_job_finds_links_across_cells(spark, tmp_path):
    # Vectors that vary in few directions have many links across the borders of cells.
    rng = np.random.default_rng(7)
    made = rng.normal(size=(4_100, 4)) @ rng.normal(size=(4, 16))
    spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(made)], "vec_id long, embedding array<double>, label int"
                          ).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r.n_links for r in queries.near_duplicate_vectors(spark, str(tmp_path)).collect()}
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    assert got == dict(enumerate(want.tolist()))


@pytest.mark.parametrize("sizes", [{}, {"group_queries": 3, "block_rows": 30, "pivots": 8, "max_groups": 2}])
def test_top_k_is_exact(spark, sizes):
    rows = made_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = [tuple(r) for r in search.top_k(frame, F.col("vec_id") % 5 == 0, k=4, **sizes).orderBy("query_id", "rank").collect()]
    usable = {i: np.floor(np.array(v) * 1024).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in sorted(i for i in usable if i % 5 == 0):
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:4])]
    assert got == want


def test_top_k_answers_queries_of_a_rare_length(spark):
    rows = [(k, [float(k % 7), 1.0, float(k % 3)]) for k in range(1, 200)] + [(1_000 + k, [float(k), 1.0]) for k in range(4)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = search.top_k(frame, F.col("vec_id") >= 1_000, k=2, scale=1, pivots=2).orderBy("query_id", "rank")
    assert [tuple(r) for r in found.collect()] == [
        (1_000, 1, 1_001, 1), (1_000, 2, 1_002, 1), (1_001, 1, 1_003, 4), (1_001, 2, 1_002, 3),
        (1_002, 1, 1_003, 7), (1_002, 2, 1_001, 3), (1_003, 1, 1_002, 7), (1_003, 2, 1_001, 4)]


def test_empty_vectors_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_duplicates(empty).count() == 0
    assert search.top_k(empty, F.col("vec_id") % 5 == 0).count() == 0
