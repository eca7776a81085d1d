"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized and closed with an end id; longer ones are cut. Pieces
are then packed by minimum bin slack: a bin opens with the longest piece left,
and a subset-sum over the lengths still available finds the combination that
fills it best. That plan needs only how many pieces each length has, a table of
at most ``capacity`` rows, so the driver plans patterns of lengths and Spark
deals the pieces to them by their number within their length.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxedges.session import Workspace, ship_code

CAPACITY = 2048
END_ID = 0
#: How byte-level BPE splits a text before merging: contractions, words, numbers and marks take one space along.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a ``tokenizers`` JSON file, in its faster form for whole texts.

    Its ids must follow the order of its merges, as those of GPT-2 do.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Printable bytes stand for themselves in the vocabulary, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(map(byte.get, token)): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, tokenizer_path: str) -> np.ndarray:
    """The ids of one whole text as unsigned 32-bit integers; special tokens written in it count as such."""
    return load_tokenizer(tokenizer_path).encode_to_numpy(text, allowed_special="all")


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32): each document's ids, closed by END_ID, in pieces.

    Only documents longer than ``capacity`` are cut; all pieces but the first are
    then full. A null text counts as empty and gives the end id alone. The
    tokenizer file must be readable at ``tokenizer_path`` on every executor.
    """
    ship_code(docs.sparkSession)

    def work(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(text.as_py() or "", tokenizer_path), END_ID).astype("<u4")
                n = len(ids)
                start, end = 0, n % capacity or min(n, capacity)
                piece = 0
                while start < n:
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = zip(*rows)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(work, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Bins as (how many alike, {length: pieces of it}), which together use up ``counts``.

    Each bin takes the longest length left and then the fullest feasible
    combination of the others. The combination comes from a subset-sum whose sets
    of reachable sums are bit sets; it is repeated while every length in it lasts.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    plan = []
    while left:
        longest = max(left)
        room = capacity - longest
        chosen = {longest: 1}
        if room:
            chosen = _fill(left, longest, room)
        times = min(left[n] // k for n, k in chosen.items())
        plan.append((times, chosen))
        for n, k in chosen.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
    return plan


def _fill(left: dict[int, int], longest: int, room: int) -> dict[int, int]:
    """The longest piece with the combination of the other pieces that leaves the least slack in ``room``."""
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for n in sorted((n for n in left if n <= room), reverse=True):
        spare = min(left[n] - (n == longest), room // n)
        take = 1
        while spare > 0:
            take = min(take, spare)
            grown = (sums | sums << (take * n)) & mask
            if grown != sums:
                steps.append((n, take, sums))
                sums = grown
            spare -= take
            take *= 2
        if sums >> room & 1:
            break
    total = sums.bit_length() - 1
    chosen = {longest: 1}
    for n, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[n] = chosen.get(n, 0) + take
            total -= take * n
    return chosen


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, lane_rows: int = 500_000,
         ws: Workspace | None = None) -> DataFrame:
    """The pieces of ``tokenized_pieces`` with ``sequence_id`` and ``offset`` in their sequence.

    Every piece is placed once and the pieces of a sequence follow each other
    without gaps from offset 0. Rows that repeat a document are packed as often as
    they occur; an empty table gives no sequences.
    """
    spark = docs.sparkSession
    ws = ws or Workspace(spark)
    pieces = ws.write(tokenized_pieces(docs, tokenizer_path, capacity), "pieces")
    lane = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(64 + pieces.count() // lane_rows))
    # A piece's number within its length: its number in its lane, after all earlier lanes.
    per_lane = pieces.groupBy("length", lane.alias("lane")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    first = per_lane.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
    own = Window.partitionBy("length", "lane").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("lane", lane).withColumn("at", F.row_number().over(own) - 1)
                .join(first.drop("n"), ["length", "lane"]).withColumn("number", F.col("first") + F.col("at")))

    counts = {r["length"]: r["n"] for r in per_lane.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, chosen in plan_bins(counts, capacity):
        offset = 0
        for n, k in chosen.items():
            rows.append((n, used[n], used[n] + times * k, k, sequence, offset))
            used[n] += times * k
            offset += n * k
        sequence += times
    slots = spark.createDataFrame(rows, "length long, low long, high long, each long, sequence long, base long")
    # The slots of one length are ranges side by side, so each piece meets the one that starts last before it.
    per_length = slots.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("low", "high", "each", "sequence", "base"))).alias("slots"))
    slot = F.filter("slots", lambda s: (s["low"] <= F.col("number")) & (F.col("number") < s["high"]))[0]
    within = F.col("number") - F.col("slot.low")
    return (numbered.join(F.broadcast(per_length), "length").withColumn("slot", slot)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("slot.sequence") + F.floor(within / F.col("slot.each"))).alias("sequence_id"),
                    (F.col("slot.base") + within % F.col("slot.each") * F.col("length")).alias("offset")))
