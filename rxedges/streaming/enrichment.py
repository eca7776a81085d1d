"""Passages sent to the text model as they arrive, failures again after a wait.

Each request has a little state: how often it was sent, and its text until it is answered. The
stateful operator only decides what to send next; it reads arriving passages and the outcomes of
earlier requests, and a timer brings a failed request back. What it decides is sent by the batch
sink, in slices whose outcomes are stored at once. A crash loses the open slice at most: the repeated
batch sends only what has no stored outcome. An answered request is never sent again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rxedges.operators.enrich import subject_key
from rxedges.session import session_conf, ship_code

REQUEST = ["task", "source", "subject"]
OUTCOMES = "task string, source string, subject string, attempt int, status string, reply string"
SENDS = "task string, source string, subject string, drug_name string, text string, attempt int"
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class Attempts(StatefulProcessor):
    """One request's attempts: sends it when it arrives, and again ``wait`` seconds after a failure, twice as long each time."""

    def __init__(self, most: int, wait: float):
        self.most, self.wait = most, wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("request", "attempt int, open boolean, drug_name string, text string")

    def _send(self, key: tuple, attempt: int, drug_name: str | None, text: str | None) -> Row:
        self.state.update((attempt, True, drug_name, text))
        return Row(task=key[0], source=key[1], subject=key[2], drug_name=drug_name, text=text, attempt=attempt)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        rows = list(rows)
        if not self.state.exists():
            new = next((r for r in rows if r.status is None), None)
            if new:
                yield self._send(key, 1, new.drug_name, new.text)
            return
        attempt, still_open, drug_name, text = self.state.get()
        last = next((r for r in rows if r.status is not None and r.attempt == attempt), None)
        if not still_open or last is None:
            return
        if answered(last) or attempt >= self.most:
            self.state.update((attempt, False, None, None))
        else:
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + int(1000 * self.wait * 2 ** (attempt - 1)))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        attempt, still_open, drug_name, text = self.state.get()
        if still_open:
            yield self._send(key, attempt + 1, drug_name, text)

    def close(self) -> None:
        pass


def answered(outcome) -> bool:
    return (outcome.status == "ok") & (outcome.reply is not None)


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows below ``folder``; none if it doesn't exist yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def send(batch: DataFrame, batch_id: int, root: str, backend, slice_size: int) -> None:
    """Send one batch of requests in slices, storing each slice's outcomes before the next is sent.

    A slice is a range of request keys in a folder of its own, so it costs the same in a batch of any size.
    """
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{root}/sent/{batch_id}")
    stored = f"{root}/outcomes/{batch_id}"
    done = _read(spark, stored, OUTCOMES).select(*REQUEST, "attempt")
    sent = spark.read.parquet(f"{root}/sent/{batch_id}").join(done, [*REQUEST, "attempt"], "left_anti")
    slices = -(-sent.count() // slice_size)
    if not slices:
        return
    place = F.conv(F.substring("request_key", 1, 8), 16, 10).cast("long")
    requests = sent.withColumn("request_key", subject_key()).withColumns(
        {"request_text": F.col("text"), "input_text": F.col("text"), "slice": F.shiftright(place * slices, 32)})
    target = f"{root}/slices/{batch_id}-{uuid.uuid4().hex[:8]}"
    requests.repartition("slice").write.partitionBy("slice").parquet(target)
    requests = spark.read.parquet(target)
    for k in range(slices):
        part = requests.where(F.col("slice") == k).drop("slice")
        replies = backend.reply(part).select("request_key", "reply", "status")
        part.select("request_key", *REQUEST, "attempt").join(replies, "request_key", "left").select(
            *REQUEST, "attempt", F.coalesce("status", F.lit("error")).alias("status"), "reply").write.mode("append").parquet(stored)


def add_passages(passages: DataFrame, root: str) -> None:
    """Queue the passages (task, source, subject, drug_name, text) that were never queued before."""
    schema = SENDS.rpartition(",")[0]
    known = _read(passages.sparkSession, f"{root}/passages", schema).select(*REQUEST)
    passages.join(known, REQUEST, "left_anti").write.mode("append").parquet(f"{root}/passages")


def start(spark: SparkSession, root: str, backend, attempts: int = 5, wait: float = 60.0, slice_size: int = 10_000,
          every: str = "10 seconds") -> StreamingQuery:
    """The running stream over the passages queued below ``root``; goes on where an earlier one stopped."""
    ship_code(spark)
    spark.createDataFrame([], OUTCOMES).write.mode("append").parquet(f"{root}/outcomes/none")

    def stream(folder: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/{folder}")
    events = stream("passages", SENDS.rpartition(",")[0]).unionByName(stream("outcomes", OUTCOMES), allowMissingColumns=True)
    sends = events.groupBy(*REQUEST).transformWithState(Attempts(attempts, wait), SENDS, "append", "processingTime")
    with session_conf(spark, STATE_STORE):
        return (sends.writeStream.foreachBatch(lambda batch, number: send(batch, number, root, backend, slice_size))
                .option("checkpointLocation", f"{root}/checkpoint").trigger(processingTime=every).start())


def results(spark: SparkSession, root: str, attempts: int = 5) -> DataFrame:
    """Every finished request: its attempts, whether it was answered or given up, and the reply."""
    ok = (F.col("status") == "ok") & F.col("reply").isNotNull()
    found = _read(spark, f"{root}/outcomes", OUTCOMES).groupBy(*REQUEST).agg(
        F.max("attempt").alias("attempts"), F.min_by("reply", F.when(ok, F.col("attempt"))).alias("reply"), F.bool_or(ok).alias("ok"))
    return found.where(F.col("ok") | (F.col("attempts") >= attempts)).select(
        *REQUEST, "attempts", F.when(F.col("ok"), "answered").otherwise("given_up").alias("outcome"), "reply")


def run_until_finished(spark: SparkSession, root: str, backend, attempts: int = 5, wait: float = 60.0,
                       slice_size: int = 10_000, every: str = "10 seconds") -> DataFrame:
    """Run the stream until every queued passage is answered or given up, then stop it."""
    expected = _read(spark, f"{root}/passages", SENDS.rpartition(",")[0]).select(*REQUEST).distinct().count()
    if results(spark, root, attempts).count() < expected:
        query, seen = start(spark, root, backend, attempts, wait, slice_size, every), None
        try:
            while results(spark, root, attempts).count() < expected:
                while query.isActive and (query.lastProgress or {"batchId": None})["batchId"] == seen:
                    time.sleep(0.2)
                if not query.isActive:
                    query.awaitTermination()  # raises what ended it
                    break
                seen = query.lastProgress["batchId"]
        finally:
            _stop_between_batches(query)
    return results(spark, root, attempts)


def _stop_between_batches(query: StreamingQuery, patience: float = 10.0) -> None:
    """Stop the stream; a batch cut short would be repeated, so wait for a pause if there is one."""
    until = time.monotonic() + patience
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < until:
        time.sleep(0.02)
    query.stop()
