"""SentencePiece encoding and decoding of whole texts.

Texts are encoded where they are read, without a shuffle: each slice of them
encodes each of its distinct words once, by the best path through the lattice of
pieces over the word's characters (Viterbi). Words go in order, so that one goes on
from the paths to the beginning that it shares with the word before.

Null and empty texts have no ids; repeated rows are encoded each for itself;
further columns are left out. An empty table gives an empty one.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.session import ship_code

MARK = "▁"
#: Texts that a task holds with their words and ids at once.
SLICE = 1000
#: Letters, without digits of any kind.
LETTER = r"[^\W\d_\xb2\xb3\xb9\xbc-\xbe]"
OTHER = rf"(?:(?!{LETTER})[^{MARK}])"
#: White space marks with the characters after them. Pieces have marks only in front.
ANY_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: The same, cut between letters and other characters.
PLAIN_WORD = re.compile(f"{MARK}*{LETTER}+|{MARK}*{OTHER}+|{MARK}+")
MIXED = re.compile(f"{LETTER}{OTHER}|{OTHER}{LETTER}")


@dataclass
class PieceTable:
    """Pieces with ids and log-probabilities, and the ids of the 256 byte pieces (empty if the model has none)."""

    pieces: list[tuple[str, int, float]]
    bytes_from: int | None
    unknown: int
    texts: list[str]

    def words_of(self, text: str | None) -> list[str]:
        """The words of a text, in order, with white space as marks; none for null and empty texts.

        No piece may reach over the end of a word. So words end between letters and
        other characters only if no piece mixes these.
        """
        return self.word.findall(MARK + text.replace(" ", MARK)) if text else []

    @cached_property
    def word(self) -> re.Pattern:
        return ANY_WORD if any(MIXED.search(p.lstrip(MARK)) for p, _, _ in self.pieces) else PLAIN_WORD

    @cached_property
    def endings(self) -> dict[str, tuple[int, float]]:
        """Id and score of every piece and, with a score that no path takes, of every ending of one that is no piece."""
        found = {p[n:]: (self.unknown, -math.inf) for p, _, _ in self.pieces for n in range(1, len(p))}
        return found | {p: (i, score) for p, i, score in self.pieces}

    @property
    def unknown_score(self) -> float:
        return min(s for _, _, s in self.pieces) - 10.0

    def fallback(self, code_point: int) -> list[int]:
        """Ids for a character without a piece."""
        if self.bytes_from is None:
            return [self.unknown]
        return [self.bytes_from + b for b in chr(code_point).encode("utf-8", "surrogatepass")]


def load_pieces(model_path: str, ranked: bool | None = None) -> PieceTable:
    """The piece table of a SentencePiece model file.

    A unigram model's scores are log-probabilities. A merge-based model has ranks
    instead (scores 0, -1, -2, ...); from these, log-probabilities are estimated by
    Zipf's law, so its texts can be split differently than by merging. ``ranked``
    says which holds; by default the scores tell.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    size = range(model.get_piece_size())
    plain = [i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if ranked is None:
        ranked = all(s == int(s) for s in scores.values())
    if ranked:
        scores = {i: -math.log(2 - s) for i, s in scores.items()}
    first_byte = next((i for i in size if model.is_byte(i)), None)
    return PieceTable([(model.id_to_piece(i), i, scores[i]) for i in plain], first_byte, model.unk_id(),
                      [model.id_to_piece(i) for i in size])


def encode_words(words: Iterable[str], table: PieceTable) -> Iterator[list[int]]:
    """The ids of each word; quickest if the words are sorted.

    Of equally good paths the one with the longer last piece wins.
    """
    endings, unknown_score = table.endings, table.unknown_score
    # For each position in the word: the score of the best path to it, and where its last piece starts, with its id.
    scores, last, before = [0.0], [(0, None)], ""
    for word in words:
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del scores[shared + 1:], last[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            start = end - 1
            best, step = scores[start] + unknown_score, (start, None)
            while start >= 0 and (piece := endings.get(word[start:end])):
                score = scores[start] + piece[1]
                if score >= best:
                    best, step = score, (start, piece[0])
                start -= 1
            scores.append(best)
            last.append(step)
        before, ids, end = word, [], len(word)
        while end:
            end, piece_id = last[end]
            ids.extend(table.fallback(ord(word[end]))[::-1] if piece_id is None else (piece_id,))
        yield ids[::-1]


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def encode(docs: DataFrame, table: PieceTable) -> DataFrame:
    """Rows (doc_id, ids) for every input row; null and empty texts have no ids."""
    ship_code(docs.sparkSession)

    def work(batches):
        for batch in slices(batches):
            number = defaultdict(count().__next__)
            texts = [np.fromiter(map(number.__getitem__, table.words_of(t.as_py())), np.int32) for t in batch["text"]]
            words = sorted(number)
            place = np.empty(len(words), np.int32)
            place[[number[w] for w in words]] = np.arange(len(words))
            ids = pa.array(encode_words(words, table), pa.list_(pa.int32()))
            sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
            texts = [place[t] for t in texts]
            ends = np.cumsum([0, *(sizes[t].sum() for t in texts)]).astype(np.int32)
            joined = ids.take(pa.array(np.concatenate([np.empty(0, np.int32), *texts]))).flatten()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, joined)], ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(work, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with ``text``; ids of encoded texts give these texts back."""
    ship_code(encoded.sparkSession)
    low = table.bytes_from if table.bytes_from is not None else len(table.texts)
    plain = [bytes([i - low]) if low <= i < low + 256 else p.replace(MARK, " ").encode("utf-8", "surrogatepass")
             for i, p in enumerate(table.texts)]

    def work(batches):
        pieces = pa.array(plain, pa.large_binary())
        for batch in slices(batches):
            ids = batch["ids"]
            parts = pieces.take(ids.flatten())
            # The bytes of all parts lie in one buffer, those of a document side by side.
            starts = np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
            data = memoryview(parts.buffers()[2] or b"")
            ends = starts[np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])]
            texts = [str(data[a:b], "utf-8", "replace")[1:] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids array<int>, text string")
