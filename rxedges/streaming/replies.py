"""The current-reply table kept up to date from a stream of model replies.

Replies stream in late, retried and sometimes twice. A stateful aggregation
keeps, per (task, source, subject), the reply with the greatest
(requested_at, reply_id); because that order is total and the maximum is
idempotent, arrival order and repeated deliveries do not matter, and a late
row with an older request time never replaces a newer reply. Each
micro-batch's changed keys are upserted by writing them under the batch id;
the table is the latest written row per key. A replayed batch overwrites its
own folder, so restarts neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.operators.replies import CURRENT_COLUMNS, REPLY_KEY
from rxedges.sources.tables import SCHEMAS

_VALUE = ["requested_at", "reply_id", "drug_name", "reply", "model"]


def read_reply_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                      name_glob: str | None = None) -> DataFrame:
    """``model_replies`` rows arriving as Parquet files in the folder ``source``."""
    reader = spark.readStream.schema(SCHEMAS["model_replies"])
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def current_reply_updates(stream: DataFrame) -> DataFrame:
    """Per key, the best successful reply seen so far (request time, then reply id, first)."""
    ok = stream.where((F.col("status") == "ok") & F.col("reply").isNotNull())
    return ok.groupBy(*REPLY_KEY).agg(F.max(F.struct(*_VALUE)).alias("r"))


def run_reply_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     files_per_batch: int | None = None, name_glob: str | None = None) -> None:
    """Upsert every reply available at ``source`` into the current-reply table and stop."""
    updates = current_reply_updates(read_reply_stream(spark, source, files_per_batch, name_glob))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*REPLY_KEY, *[F.col(f"r.{c}").alias(c) for c in _VALUE]).write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")

    query = (
        updates.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_reply_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-reply table: per key, the best row across all written batches."""
    rows = spark.read.parquet(out_dir)
    best = rows.groupBy(*REPLY_KEY).agg(F.max(F.struct(*_VALUE)).alias("r"))
    return best.select(*REPLY_KEY, *[F.col(f"r.{c}").alias(c) for c in _VALUE]).select(*CURRENT_COLUMNS)
