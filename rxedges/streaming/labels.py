"""Label archives as a stream: incremental ingest and daily arrival counts.

Both jobs read ``label_files`` rows with Structured Streaming's file source,
which records in its checkpoint which input files each micro-batch took.
Output is written per micro-batch into a folder named after the batch id,
overwriting that folder. If a job stops after writing a batch but before
recording it as committed, the restart replays the same batch id over the
same files and overwrites the same folder, so no row is lost or doubled.
No watermark is set: late files are always taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.session import session_conf
from rxedges.sources import label_archives as LA
from rxedges.sources.tables import SCHEMAS

LABEL_COLUMNS = ["path", "set_id", "version", "effective_date", "ingredients", "indications_text",
                 "usage_text", "contraindications_text"]


def read_label_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                      name_glob: str | None = None) -> DataFrame:
    """``label_files`` rows arriving as Parquet files in the folder ``source``.

    ``name_glob`` keeps only matching file names (for a folder shared with other tables).
    """
    reader = spark.readStream.schema(SCHEMAS["label_files"])
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Decode one micro-batch of archives; write its labels and its quarantine rows."""
    spark = batch.sparkSession
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": LA.ARCHIVES_PER_BATCH}):
        decoded = batch.select("path", "content").where(~LA.is_junk("path"))
        parsed = LA.decode_archives(decoded)
        target = _batch_folder(f"{out_dir}/parsed", batch_id)
        parsed.drop("xml").write.mode("overwrite").parquet(target)
    parsed = spark.read.parquet(target)
    LA.label_rows(parsed).select(*LABEL_COLUMNS).write.mode("overwrite").parquet(
        _batch_folder(f"{out_dir}/labels", batch_id))
    junk = batch.where(LA.is_junk("path")).select(
        "path", F.lit("skipped").alias("status"), F.lit(None).cast("string").alias("xml_member"))
    LA.quarantine(parsed).unionByName(junk).write.mode("overwrite").parquet(
        _batch_folder(f"{out_dir}/quarantine", batch_id))


def run_label_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     files_per_batch: int | None = None, name_glob: str | None = None) -> None:
    """Process every file available at ``source`` and stop (resumes from ``checkpoint``)."""
    stream = read_label_stream(spark, source, files_per_batch, name_glob)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def label_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested label table: every batch folder, one row per path."""
    return spark.read.parquet(f"{out_dir}/labels").select(*LABEL_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").select("path", "status", "xml_member")


def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_arrivals(stream: DataFrame) -> DataFrame:
    """Running per-day counts of files, bytes and junk files (a stateful aggregation)."""
    return stream.groupBy(utc_day("modification_time").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(LA.is_junk("path")).alias("junk"),
    )


def run_daily_arrivals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, name_glob: str | None = None) -> None:
    """Update the per-day counts with every file available at ``source`` and stop."""
    counts = daily_arrivals(read_label_stream(spark, source, files_per_batch, name_glob).select(
        "path", "length", "modification_time"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    query = (
        counts.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def arrivals_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-day counts: each day's row from the latest batch that updated it."""
    rows = spark.read.parquet(out_dir)
    latest = rows.groupBy("day").agg(F.max_by(F.struct("files", "bytes", "junk"), "batch_id").alias("r"))
    return latest.select("day", "r.files", "r.bytes", "r.junk")
