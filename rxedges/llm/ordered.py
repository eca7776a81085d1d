"""Order within groups of any size: positions, bounded runs and digests.

Rows are dealt to tasks by ranges of (group, order), so that one group's rows can
lie in many tasks. Only the borders between tasks, one row for each, meet on the
driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxedges.session import Workspace


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def group_starts(table: pa.Table | pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Where each stretch of rows with equal ``keys`` begins; nulls are equal to each other."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table[key]
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from sorted batches, with the groups' borders (first 0, last the table's length).

    A group is held in memory, so callers bound its rows.
    """
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = group_starts(held, keys)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held, np.append(group_starts(held, keys), held.num_rows)


def numbered(rows: DataFrame, group: str, order: list[Column], ws: Workspace, name: str) -> DataFrame:
    """``rows`` with ``at``, each row's position in its group by ``order``, from 0; written as table ``name``.

    A null group is a group of its own. Rows that tie in ``order`` get different positions.
    """
    schema = T.StructType([*rows.schema.fields, T.StructField("at", T.LongType()), T.StructField("task", T.IntegerType()),
                           T.StructField("task_row", T.LongType())])

    def count(batches):
        task, seen, last, length = TaskContext.get().partitionId(), 0, None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            starts = group_starts(batch, [group])
            at = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
            if seen and batch[group][0].as_py() == last:
                at[:starts[1] if len(starts) > 1 else n] += length
            last, length = batch[group][n - 1].as_py(), int(at[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(at), pa.array(np.full(n, task, np.int32)), pa.array(np.arange(seen, seen + n))],
                names=schema.names)
            seen += n

    keys = [F.col(group), *order]
    found = ws.write(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(count, schema), name)
    # A group goes on from the last rows of one task to the first of the next. One row for each task.
    borders = found.groupBy("task").agg(F.min_by(F.struct(group), "task_row").alias("first"),
                                        F.max_by(F.struct(group, "at", "task_row"), "task_row").alias("last"))
    before, carried, length = [], None, 0
    for row in sorted(borders.collect(), key=lambda r: r.task):
        earlier = length if carried is not None and carried == row.first[0:1] else 0
        before.append((row.task, earlier))
        carried = row.last[0:1]
        length = row.last.at + 1 + (earlier if row.last.at == row.last.task_row else 0)
    earlier = F.broadcast(rows.sparkSession.createDataFrame(before, "task int, earlier long"))
    at = F.col("at") + F.when(F.col("at") == F.col("task_row"), F.col("earlier")).otherwise(0)
    return found.join(earlier, "task").select(*rows.columns, at.alias("at"))


def digests(rows: DataFrame, group: str, order: list[str], texts: list[str], between: str = "",
            totals: tuple[str, ...] = ()) -> DataFrame:
    """For each group the SHA-256 of its texts in order, joined by ``between``: ``<text>_sha256`` and ``<text>_chars``.

    Null texts are left out. ``totals`` are whole-number columns to sum. A digest is a chain, so a
    group's rows pass through one task; they are read in order and never held together.
    """
    kind = rows.schema[group]
    schema = T.StructType([T.StructField(group, kind.dataType)]
                          + [T.StructField(f"{t}_sha256", T.StringType()) for t in texts]
                          + [T.StructField(c, T.LongType()) for c in [*(f"{t}_chars" for t in texts), *totals]])

    def run(batches):
        key, chains, sums = None, None, None
        for batch in batches:
            done = []
            columns = {c: batch[c].to_pylist() for c in [*texts, *totals]}
            starts = group_starts(batch, [group])
            for start, end in zip(starts, np.append(starts, batch.num_rows)[1:]):
                found = batch[group][int(start)].as_py()
                if chains is None or found != key:
                    if chains is not None:
                        done.append([key, *(chains[t].hexdigest() for t in texts), *sums.values()])
                    key, chains = found, {t: hashlib.sha256() for t in texts}
                    sums, begun = {c: 0 for c in [*texts, *totals]}, set()
                for t in texts:
                    pieces = [x for x in columns[t][start:end] if x is not None]
                    if pieces:
                        joined = (between if t in begun else "") + between.join(pieces)
                        begun.add(t)
                        chains[t].update(joined.encode())
                        sums[t] += len(joined)
                for c in totals:
                    sums[c] += sum(x or 0 for x in columns[c][start:end])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
        if chains is not None:
            last = [key, *(chains[t].hexdigest() for t in texts), *sums.values()]
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, arrow)], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    narrow = rows.select(group, *order, *texts, *totals)
    return narrow.repartition(group).sortWithinPartitions(group, *order).mapInArrow(run, schema)
