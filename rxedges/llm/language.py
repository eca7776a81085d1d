"""Language identification by prediction by partial matching over bytes.

Each language has byte contexts of up to three bytes with frozen counts. The
probability of the next byte comes from the longest context seen; a byte new to
that context costs an escape and is predicted by the next shorter one, among the
bytes not yet ruled out. The code length of a text is the sum over all its bytes,
and the language with the shortest code wins.

Statistics never change while scoring, so the context trees of all languages are
compiled into one table of code lengths, indexed by context and next byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxedges.llm.ordered import free_name
from rxedges.llm.sampling import drawn
from rxedges.session import ship_code

UNDETERMINED = "und"
ORDER = 3
PAD = " " * ORDER
#: Bytes scored at once in a task.
BLOCK = 1 << 18


@dataclass
class LanguageModel:
    """``symbol`` maps bytes to symbols, ``state`` a three-symbol context to its row in ``bits``.

    ``bits[state * n_symbols + symbol]`` holds the code length per language.
    """

    languages: list[str]
    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray
    n_symbols: int

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits per text and language; text j is ``data[offsets[j]:offsets[j+1]]``, led by ``PAD``."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        starts, ends = offsets[:-1] + ORDER, offsets[1:]
        n = self.n_symbols
        for low in range(0, int(offsets[-1]), BLOCK):
            high = min(low + BLOCK, int(offsets[-1]))
            first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")
            if first >= last:
                continue
            sym = self.symbol[data[max(0, low - ORDER): high]].astype(np.int64)
            if low < ORDER:
                sym = np.r_[np.zeros(ORDER - low, np.int64), sym]
            context = (sym[:-3] * n + sym[1:-2]) * n + sym[2:-1]
            cost = self.bits[self.state[context] * n + sym[3:]]
            run = np.zeros((high - low + 1, len(self.languages)))
            np.cumsum(cost, axis=0, out=run[1:], dtype=np.float64)
            a = np.clip(starts[first:last], low, high) - low
            b = np.clip(ends[first:last], low, high) - low
            total[first:last] += run[np.maximum(a, b)] - run[a]
        return total


def train(labelled: DataFrame, docs_per_language: int = 2_000, max_grams: int = 300_000,
          table_mb: int = 48) -> LanguageModel:
    """Learn from rows (doc_id, text, lang) with non-null text and lang.

    About ``docs_per_language`` whole texts of each language are used, chosen by a
    hash of doc_id. ``max_grams`` bounds the four-byte sequences of each language
    that are sent to the driver, most frequent first, and ``table_mb`` the compiled
    table, which all languages share evenly. Without a labelled text the model knows no
    language.
    """
    spark = labelled.sparkSession
    ship_code(spark)
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(256, np.int16), np.zeros(1, np.int32), np.zeros((1, 0), np.float32), 1)
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, docs_per_language / counts[k]))])
    chosen = rows.where(drawn("doc_id", share[F.col("lang")])).select(
        F.concat(F.lit(PAD), F.lower("text")).alias("text"),
        F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int").alias("language"))

    def count(batches):
        for batch in batches:
            data, offsets = _bytes_of(batch.column(0))
            language = np.repeat(np.asarray(batch.column(1)), np.diff(offsets)).astype(np.uint64)
            word = data.astype(np.uint64)
            gram = (language[3:] << 32) | (word[:-3] << 24) | (word[1:-2] << 16) | (word[2:-1] << 8) | word[3:]
            inside = np.ones(len(data), bool)
            for k in range(ORDER):
                inside[offsets[:-1] + k] = False
            gram, n = np.unique(gram[inside[3:]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])

    in_language = Window.partitionBy(F.shiftright("gram", 32)).orderBy(F.desc("n"), "gram")
    grams = (chosen.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .withColumn("place", F.row_number().over(in_language)).where(F.col("place") <= max_grams)
             .select("gram", "n").toPandas())
    return compile_model(languages, grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.float64), table_mb)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without gaps, and the offsets of its rows."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def compile_model(languages: list[str], gram: np.ndarray, n: np.ndarray, table_mb: int = 48) -> LanguageModel:
    """Build the table of code lengths from counts of (language, four bytes), language from 1."""
    parts = [(gram >> s) & 255 for s in (24, 16, 8, 0)]
    # Symbol 0 stands for every byte that the training texts lack.
    seen = np.unique(np.concatenate([*parts, [32]]))
    symbol = np.zeros(256, np.int16)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size, width = len(seen) + 1, len(languages)
    p, q, r, s = (symbol[x].astype(np.int64) for x in parts)
    lang = (gram >> 32) - 1

    def predict(context: np.ndarray, known: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Next-symbol probabilities of the ``known`` contexts, from counts and those one byte shorter."""
        at = np.searchsorted(known, context)
        at[at == len(known)] = 0
        use = known[at] == context
        count = np.zeros((len(known), width, size))
        np.add.at(count, (at[use], lang[use], s[use]), n[use])
        total, kinds = count.sum(2, keepdims=True), (count > 0).sum(2, keepdims=True)
        rest = np.where(count > 0, 0.0, above)
        left = rest.sum(2, keepdims=True)
        escape = np.where(left > 0, kinds, 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            mixed = np.where(count > 0, count, escape * rest / left) / (total + escape)
        return np.where(total > 0, mixed, above)

    zero = np.zeros(len(gram), np.int64)
    flat = np.full((1, width, size), 1.0 / size)
    tables, known = [predict(zero, np.array([0]), flat)], [np.array([0])]
    room = max(1, table_mb * 1_000_000 // (4 * size * width) // 2)
    state = np.zeros(size ** 3, np.int32)
    cube = state.reshape(size, size, size)
    base = 1
    for depth, context in enumerate((r, q * size + r, (p * size + q) * size + r), 1):
        values, where = np.unique(context, return_inverse=True)
        # Languages take turns, each with the most frequent of its contexts that are left.
        pair, at = np.unique(where * width + lang, return_inverse=True)
        order = np.lexsort((-np.bincount(at, n), pair % width))
        owner = pair[order] % width
        turn = np.full(len(values), len(pair))
        np.minimum.at(turn, pair[order] // width, np.arange(len(pair)) - np.searchsorted(owner, owner))
        values = np.sort(values[np.argsort(turn, kind="stable")[:room]])
        # The context one byte shorter drops the oldest byte.
        shorter = values % size ** (depth - 1)
        at = np.searchsorted(known[-1], shorter)
        at[at == len(known[-1])] = 0
        hit = known[-1][at] == shorter
        values, at = values[hit], at[hit]
        tables.append(predict(context, values, tables[-1][at]))
        rows = np.arange(base, base + len(values), dtype=np.int32)
        if depth == 1:
            cube[:, :, values] = rows
        elif depth == 2:
            cube[:, values // size, values % size] = rows
        else:
            state[values] = rows
        known.append(values)
        base += len(values)
    bits = -np.log2(np.concatenate(tables)).transpose(0, 2, 1).reshape(-1, width).astype(np.float32)
    return LanguageModel(languages, symbol, state, bits, size)


def identify(docs: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The input rows with two more columns, the language and its score.

    Whole texts are scored. The score is the probability of the chosen language
    given equal odds before reading. A text that is null or has no letter is
    ``und`` with score 0, as is every text for a model that knows no language; ties go to
    the language that sorts first. Input columns
    with one of the two ``names`` are replaced.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(model)
    own = [c for c in docs.columns if c not in names]
    if not model.languages:
        return docs.select(*own, F.lit(UNDETERMINED).alias(names[0]), F.lit(0.0).alias(names[1]))
    at = own.index("text")

    def work(batches):
        for batch in batches:
            text = batch.column(at)
            letter = pc.match_substring_regex(text, r"\p{L}").fill_null(False)
            read = pc.if_else(letter, pc.utf8_lower(text), "")
            data, offsets = _bytes_of(pc.binary_join_element_wise(PAD, read, ""))
            lengths = shared.value.code_lengths(data, offsets)
            odds = np.exp2(lengths.min(1, keepdims=True) - lengths).sum(1)
            best = pa.array(np.array(shared.value.languages, object)[lengths.argmin(1)], pa.string())
            added = [pc.if_else(letter, best, UNDETERMINED), pc.if_else(letter, pa.array(1 / odds), 0.0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*own, *names])

    return docs.select(*own).mapInArrow(work, docs.select(*own).schema.add(names[0], "string").add(names[1], "double"))


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The input rows, columns unchanged, whose language can be told.

    Texts that are null or lack letters go, as do those for which no language is
    likelier than ``min_score``. A model that knows no language rejects no text with letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language, score = free_name(docs, "language"), free_name(docs, "score")
    marked = identify(docs, model, (language, score))
    return marked.where((F.col(language) != UNDETERMINED) & (F.col(score) >= min_score)).select(docs.columns)
