r"""Chat formatting: turns to training text, with a mask over what a model shall learn.

A template is any function from a list of (role, text) turns to text; nothing else is known of
it. Successive prefixes of a conversation are rendered, and consecutive outputs compared:
what is new belongs to the last turn. A second rendering, with a mark in place of the turn's
text, shows where in it the text stands. Some templates rewrite history, for example
by dropping earlier reasoning; then an output doesn't begin with the one before it. This
is counted, and a turn that was rewritten isn't learned from.

Rendering every prefix takes time in the square of the length, so a conversation is formatted
in parts of 64 turns, which any tasks can take. Each part is rendered behind the two turns before it,
and what these add is cut off. So a template may look back two turns, and further within a part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.llm.merkle import row_digest
from rxedges.llm.ordered import numbered, whole_groups
from rxedges.session import Workspace

Template = Callable[[list[tuple[str, str]]], str]

PART, LEAD = 64, 2
MARK = "\U0010fffd"  # a private character, to find where a template puts a turn's text

# Strings that tokenizers read as control tokens. In a text they get a backslash after their first
# character, one more than they have, so that taking one away restores any text.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def marked_turns(turns: list[tuple[str, str]]) -> str:
    """The default template: every turn as ``<s>role``, a new line, its text and ``</s>``."""
    return "".join(f"<s>{escape(_one_line(role))}\n{escape(text)}</s>" for role, text in turns)


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def read_marked_turns(text: str) -> list[tuple[str, str]]:
    """The turns that ``marked_turns`` wrote."""
    found = [turn.split("\n", 1) for turn in text[3:-4].split("</s><s>")] if text else []
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(said)) for role, said in found]


def rendered(template: Template, turns: list[tuple[str, str]], lead: int) -> tuple[str, list[tuple[int, int, int, int] | None], int]:
    """Text of the turns after the first ``lead``, each turn's span and its text's span, and how many turns rewrote others.

    Spans count code points of that text. A turn that a later one rewrote has none.
    """
    before = template(turns[:lead]) if lead else ""
    base, spans, rewrites = len(before), [], 0
    for k in range(lead, len(turns)):
        role, _ = turns[k]
        after = template(turns[:k + 1])
        kept = len(before) if after.startswith(before) else len(os.path.commonprefix([before, after]))
        if kept < len(before):
            rewrites += 1
            base = min(base, kept)
            spans = [s if s and s[1] <= kept else None for s in spans]
        probe = template([*turns[:k], (role, MARK)])
        start = probe.find(MARK, kept)
        end = len(after) - (len(probe) - start - 1)
        spans.append((kept, len(after), start, end) if kept <= start <= end else (kept, len(after), kept, kept))
        before = after
    return before[base:], [s and tuple(x - base for x in s) for s in spans], rewrites


def format_conversations(turns: DataFrame, template: Template = marked_turns, learned: tuple[str, ...] = ("assistant",),
                         ws: Workspace | None = None) -> DataFrame:
    """Formatted text of every conversation (conv_id, turn, role, text), in parts that follow each other.

    One row for each ``part`` of up to 64 turns: its ``text``, ``turns`` with the span of each turn
    (null if rewritten), ``loss`` with the spans to learn from, those of the texts of ``learned`` roles, and
    ``rewrites``. Spans begin at 0 and leave out their end. Turns are taken by ``turn`` (null first), ties by a
    digest of role and text; a null role or text is empty. Other columns are left out.
    """
    ws = ws or Workspace(turns.sparkSession)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = numbered(rows, "conv_id", [F.col("turn"), row_digest(["role", "text"])], ws, "chat_turns")
    part = F.floor(F.col("at") / PART)
    parts = F.when(F.col("at") % PART >= PART - LEAD, F.array(part, part + 1)).otherwise(F.array(part))
    dealt = rows.select("conv_id", F.explode(parts).alias("part"), "at", "role", "text")

    def run(batches):
        for table, borders in whole_groups(batches, ["conv_id", "part"]):
            roles, texts, at = (table[c].to_pylist() for c in ("role", "text", "at"))
            numbers, found = table["part"].to_pylist(), []
            for a, b in zip(borders, borders[1:]):
                lead = sum(x < numbers[a] * PART for x in at[a:min(a + LEAD, b)])
                if lead == b - a:  # the conversation ends with the part before
                    continue
                text, spans, rewrites = rendered(template, list(zip(roles[a:b], texts[a:b])), lead)
                loss = [{"start": s[2], "end": s[3]} for s, role in zip(spans, roles[a + lead:b]) if s and role in learned]
                found.append((int(a), text, [s and {"start": s[0], "end": s[1]} for s in spans], loss, rewrites))
            first, text, spans, loss, rewrites = zip(*found) if found else [()] * 5
            kept = table.select(["conv_id", "part"]).take(pa.array(first, pa.int64())).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [*(c.combine_chunks() for c in kept.columns), pa.array(text, pa.string()), pa.array(spans, SPANS), pa.array(loss, SPANS),
                 pa.array(rewrites, pa.int64())], names=["conv_id", "part", "text", "turns", "loss", "rewrites"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    span = "array<struct<start:long,end:long>>"
    return dealt.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "at").mapInArrow(
        run, f"conv_id {kind}, part long, text string, turns {span}, loss {span}, rewrites long")


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def read_back(parts: DataFrame) -> DataFrame:
    """What ``format_conversations`` with its default template wrote, read from the text alone.

    For each part: ``n_turns``, ``turns`` (role and text, each with a new line after it), and ``loss``, the
    unescaped text under the mask.
    """
    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            turns = [read_marked_turns(t) for t in texts]
            loss = ["".join(unescape(text[s["start"]:s["end"]]) for s in spans) for text, spans in zip(texts, batch["loss"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["part"], pa.array([len(t) for t in turns], pa.int64()),
                 pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in turns], pa.string()), pa.array(loss, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["conv_id", "part", "n_turns", "turns", "loss", "formatted_chars"])

    kind = parts.schema["conv_id"].dataType.simpleString()
    return parts.select("conv_id", "part", "text", "loss").mapInArrow(
        run, f"conv_id {kind}, part long, n_turns long, turns string, loss string, formatted_chars long")
