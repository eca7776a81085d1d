"""Conversation structure repair: the cheapest edits after which roles alternate.

A conversation is in order if it is empty, or has an optional system turn and then
one or more pairs of a user and an assistant turn. Each turn is kept (``K``, cost 0), given the
role user or assistant (``R``, 1) or deleted (``D``, 2); an empty turn of either role can be
inserted anywhere (``I``, 5). Blank and repeated turns must go; a truncated turn that
stays costs 5 more. Among the cheapest audits (the edits' letters in order) the least in ASCII order counts.

The costs from every turn and state to the end come from a dynamic program over runs of
turns: a run's least costs between its ends are a small matrix, so runs are
solved in parallel and one pass over the matrices joins them. Within a run, the
edits that lie on some cheapest way are ranked by prefix doubling, by the audits of
1, 2, 4, ... letters that start with them. The ranks choose at every state; the doubled pointers
then mark the way. Conversations of any length are split over tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxedges.llm.merkle import row_digest
from rxedges.llm.ordered import group_starts, numbered
from rxedges.session import Workspace

RUN = 256          # turns solved together
NEVER = 1 << 40    # a cost beyond all others
WHITE = r"\x20\x09-\x0D"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
PROPER = np.array([2, 2, 3, 2])                                    # next state if the fitting role of user and assistant follows
KEEP = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])  # by state and role: other, s, u, a
ENDS = [0, 10, 5, 0]                                               # cost of the empty turns still missing at the end
TAILS = ["", "ua", "a", ""]
LETTERS = "DIKR"
INSERT = 1
# An edit as written per turn: D, K, U or A (the role given), after u or a for each turn inserted before it.
ROLES = {"U": "user", "A": "assistant", "u": "user", "a": "assistant"}


def faults(role: str | Column, text: str | Column, repeated: Column) -> Column:
    """A turn's first fault: blank, duplicate (``repeated``), truncated; null if it has none."""
    return (F.when(~F.coalesce(text, F.lit("")).rlike(f"[^{WHITE}]"), "blank").when(repeated, "duplicate")
            .when(~text.rlike(f"[.!?][{WHITE}]*\\z"), "truncated"))


def _layers(lengths: np.ndarray) -> np.ndarray:
    """Where each run's layers of states begin: one before every turn, and one after the last."""
    return np.append(0, np.cumsum(lengths + 1))


def _edits(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every layer, state and edit in the order of LETTERS: the cost, and the node (layer * 4 + state) reached."""
    first = _layers(lengths)
    turn = np.ones(first[-1], bool)
    turn[first[1:] - 1] = False
    cost = np.full((first[-1], 4, 4), NEVER)
    head = np.repeat(np.arange(first[-1] * 4).reshape(-1, 4, 1), 4, axis=2)
    at, state = np.flatnonzero(turn)[:, None], np.arange(4)
    role, fault = codes % 4, codes // 4
    stays = np.where(fault == 2, NEVER, np.where(fault == 1, 5, 0))[:, None]
    kept = KEEP[state, role[:, None]]
    cost[at, state, 0], head[at, state, 0] = 2, (at + 1) * 4 + state
    cost[at, state, 1], head[at, state, 1] = 5, at * 4 + PROPER
    cost[at, state, 2], head[at, state, 2] = np.where(kept < 0, NEVER, stays), (at + 1) * 4 + np.maximum(kept, 0)
    cost[at, state, 3], head[at, state, 3] = np.minimum(stays + 1, NEVER), (at + 1) * 4 + PROPER
    return cost, head


def least_costs(codes: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least costs from every layer and state of many runs, given those after each run (runs, 4 states, k cases)."""
    cost, head = _edits(codes, lengths)
    first = _layers(lengths)
    least = np.full((first[-1] * 4, ends.shape[2]), NEVER)
    least[((first[1:] - 1)[:, None] * 4 + np.arange(4))] = ends
    for back in range(2, int(lengths.max(initial=0)) + 2):  # all runs step back together, each from its own end
        layer = first[1:][lengths + 1 >= back] - back
        node = layer[:, None] * 4 + np.arange(4)
        ways = [cost[layer, :, e, None] + least[head[layer, :, e]] for e in (0, 2, 3)]
        least[node] = np.minimum(np.minimum.reduce(ways), NEVER)
        for _ in range(2):  # at most a user and an assistant turn are missing in one place
            least[node] = np.minimum(least[node], 5 + least[head[layer, :, INSERT]])
    return least


def cheapest_edits(codes: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the four states a run can begin in: the edits of every turn, and each run's last state.

    ``ends`` are the costs from the states after each run (runs, 4).
    """
    cost, head = _edits(codes, lengths)
    first = _layers(lengths)
    nodes = first[-1] * 4
    least = least_costs(codes, lengths, ends[:, :, None])[:, 0]
    cost, head = cost.reshape(nodes, 4), head.reshape(nodes, 4)
    tail, letter = np.nonzero((cost + least[head] == least[:, None]) & (cost < NEVER) & (least < NEVER)[:, None])
    over = np.setdiff1d(np.arange(nodes), tail)  # where runs end, or where no way leads on
    tail, tip = np.append(tail, over), np.append(head[tail, letter], over)
    rank = np.append(letter + 1, np.zeros(len(over), int))
    arcs = np.lexsort((rank, tail))
    jumps = []
    while True:
        # Arcs that leave a node begin with different letters, so the first by rank stays first as ranks grow finer.
        arcs = arcs[np.lexsort((rank[arcs], tail[arcs]))]
        best = arcs[np.append(True, np.diff(tail[arcs]) > 0)]
        jumps.append(tip[best])
        onward = best[tip]
        if np.array_equal(tip[onward], tip):
            break
        rank = np.unique(rank * (rank.max() + 1) + rank[onward], return_inverse=True)[1]
        tip = tip[onward]
    chosen = np.append(letter, np.full(len(over), -1))[best]

    # What happens to a turn, beginning at a state before it: turns inserted, then its own edit.
    state = np.tile(np.arange(4), first[-1])
    second = PROPER[state] == 3
    words = np.select([chosen == 0, chosen == 2, chosen == 3], ["D", "K", np.where(second, "A", "U")], "").astype(object)
    inserts = chosen == INSERT
    after = np.where(inserts, head[:, INSERT], 0)
    for once in (~inserts[after], inserts[after]):
        these = inserts & once
        words[these] = np.where(second, "a", "u").astype(object)[these] + words[after[these]]

    turn = np.ones(first[-1], bool)
    turn[first[1:] - 1] = False
    found, last = np.empty((4, len(codes)), object), np.empty((4, len(lengths)), int)
    for begin in range(4):
        way = np.zeros(nodes, bool)
        way[first[:-1] * 4 + begin] = True
        for jump in reversed(jumps):
            way[jump[way]] = True
        entered = way.copy()
        entered[after[way & inserts]] = False
        entered = entered.reshape(-1, 4)
        found[begin] = words.reshape(-1, 4)[np.arange(first[-1]), entered.argmax(1)][turn]
        last[begin] = way.reshape(-1, 4)[first[1:] - 1].argmax(1)
    return found, last


def _solved(batches):
    """Every run's edits and last state for each of the four states it can begin in."""
    for batch in batches:
        codes, lengths = _codes(batch)
        ends = np.array(batch["ends"].to_pylist(), np.int64).reshape(-1, 4)
        found, last = cheapest_edits(codes, lengths, ends)
        borders = np.append(0, np.cumsum(lengths))
        ways = [[",".join(found[begin, a:b]) for begin in range(4)] for a, b in zip(borders, borders[1:])]
        yield _with(batch, edits=pa.array(ways, pa.list_(pa.string())), last=pa.array(last.T.tolist(), pa.list_(pa.int64())))


def _with(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    codes = batch["codes"].to_pylist()
    return np.array([c for run in codes for c in run], np.int64), np.array([len(run) for run in codes], np.int64)


def _matrices(batches):
    """Every run's least costs from the states before it to those after it."""
    for batch in batches:
        codes, lengths = _codes(batch)
        between = np.repeat(np.where(np.eye(4, dtype=bool), 0, NEVER)[None], len(lengths), 0)
        least = least_costs(codes, lengths, between).reshape(-1, 16)[_layers(lengths)[:-1]]
        yield _with(batch, costs=pa.array(least.tolist(), pa.list_(pa.int64())))


def _conversations(batches, key: str):
    """Each row's number in its batch, and whether another conversation begins there, through all of a task."""
    last = started = None
    for batch in batches:
        fresh = np.zeros(batch.num_rows, bool)
        fresh[group_starts(batch, [key])] = True
        if batch.num_rows:
            fresh[0] = not started or batch[key][0].as_py() != last
            started, last = True, batch[key][batch.num_rows - 1].as_py()
        yield batch, fresh.tolist()


def repair(turns: DataFrame, ws: Workspace | None = None) -> tuple[DataFrame, DataFrame]:
    """The turns (conv_id, turn, role, text) with their faults and edits, and a report for each conversation.

    Turns are taken by ``turn`` (null first), ties by a digest of role and text; a null role or
    text counts as empty, and other columns are left out. The first table adds ``at`` (place from 0), ``fault`` and ``edit``
    (see ROLES), from which ``repaired`` makes the new turns. The report has the edits' ``cost``
    and ``audit``, ``gaps`` in the turn numbers, the number of turns with each fault, and ``illegal``
    neighbours, such as two user turns. An empty table gives two empty tables.
    """
    ws = ws or Workspace(turns.sparkSession)
    empty = F.lit("")
    rows = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = numbered(rows.withColumn("same", row_digest(["conv_id", "role", "text"])), "conv_id",
                    [F.col("turn"), F.col("same")], ws, "turns")
    again = ws.write(rows.groupBy("same").agg(F.min("at").alias("said"), F.count("*").alias("n")).where("n > 1").drop("n"),
                     "repeated_turns")
    role = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for x in ("s", 1, "u", 2, "a", 3)]), F.substring("role", 1, 1)),
                      F.lit(0))
    checked = rows.select("conv_id", "turn", "at", "same", role.alias("initial"), faults(F.col("role"), F.col("text"), F.lit(False)).alias("own"))
    checked = ws.write(checked.join(again, "same", "left").select(
        "conv_id", "turn", "at", "initial", F.when((F.col("at") > F.col("said")) & ~F.col("own").eqNullSafe("blank"), "duplicate")
        .otherwise(F.col("own")).alias("fault")), "checked_turns")

    code = F.col("initial") + 4 * F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    runs = checked.groupBy("conv_id", F.floor(F.col("at") / RUN).alias("run")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("at", code.alias("code")))), lambda t: t["code"].cast("long")).alias("codes"))
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, run long, codes array<long>"
    runs = runs.mapInArrow(_matrices, f"{conv}, costs array<long>")

    def join_costs(batches):
        """The costs after every run, from the last one back."""
        ends = ENDS
        for batch, fresh in _conversations(batches, "conv_id"):
            after, before, is_last = [], [], fresh
            for costs, new in zip(batch["costs"].to_pylist(), fresh):
                ends = ENDS if new else ends
                after.append(ends)
                ends = [min(costs[4 * a + b] + ends[b] for b in range(4)) for a in range(4)]
                before.append(ends[0])
            yield _with(batch.select(["conv_id", "run", "codes"]), ends=pa.array(after, pa.list_(pa.int64())),
                        cost=pa.array(before, pa.int64()), final=pa.array(is_last, pa.bool_()))

    def join_states(batches):
        """The edits for the state that each run does begin in, from the first one on."""
        state = role = 0
        for batch, fresh in _conversations(batches, "conv_id"):
            chosen, wrong = [], []
            columns = [batch[c].to_pylist() for c in ("codes", "edits", "last", "final")]
            for codes, edits, last, final, new in zip(*columns, fresh):
                state = 0 if new else state
                roles = np.array(codes) % 4
                pairs = 4 * np.append(role, roles[:-1]) + roles
                wrong.append(int((~np.isin(pairs[1 if new else 0:], [6, 11, 14])).sum()))  # s u, u a, a u
                way, state, role = edits[state], last[state], int(roles[-1])
                chosen.append(way + (TAILS[state] if final else ""))
            yield _with(batch.select(["conv_id", "run", "cost"]), edits=pa.array(chosen, pa.string()), illegal=pa.array(wrong, pa.int64()))

    runs = runs.repartition("conv_id").sortWithinPartitions("conv_id", F.col("run").desc()).mapInArrow(
        join_costs, f"{conv}, ends array<long>, cost long, final boolean")
    runs = runs.repartition("conv_id", "run").mapInArrow(
        _solved, f"{conv}, ends array<long>, cost long, final boolean, edits array<string>, last array<long>")
    runs = ws.write(runs.repartition("conv_id").sortWithinPartitions("conv_id", "run").mapInArrow(
        join_states, f"{conv.split(', codes')[0]}, cost long, edits string, illegal long"), "turn_edits")

    edits = runs.select(F.col("conv_id").alias("of"), "run", F.posexplode(F.split("edits", ",")).alias("k", "edit"))
    edits = edits.select("of", (F.col("run") * RUN + F.col("k")).alias("place"), "edit")
    found = checked.select(F.col("conv_id").alias("of"), F.col("at").alias("place"), "fault")
    same_turn = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("at") == F.col("place"))
    edited = rows.drop("same").join(edits, same_turn).drop("of", "place").join(found, same_turn).drop("of", "place")

    letters = F.translate(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("run", "edits"))), lambda r: r["edits"]), ""),
                          "UAua,", "RRII")
    ways = runs.groupBy(F.col("conv_id").alias("of")).agg(F.min_by("cost", "run").alias("cost"), letters.alias("audit"),
                                                         F.sum("illegal").alias("illegal"))
    numbers = checked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = numbers.join(ways, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return edited, report


def repaired(edited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations in order (``at``, then ``step``), from the first table of ``repair``."""
    steps = edited.select("conv_id", "turn", "role", "text", "at", F.posexplode(F.split("edit", "")).alias("step", "edit")).where(
        "edit <> 'D' and edit <> ''")
    given = F.element_at(F.create_map(*[F.lit(x) for pair in {"K": None, **ROLES}.items() for x in pair]), F.col("edit"))
    added = F.col("edit").isin("u", "a")
    return steps.select("conv_id", "at", "step", F.when(~added, F.col("turn")).alias("turn"),
                        F.coalesce(given, "role").alias("role"), F.when(added, "").otherwise(F.col("text")).alias("text"))
