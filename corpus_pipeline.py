"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept. Its result is written as Parquet and read back, so a lost executor
repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.llm import language, lines, packing, pii, simhash
from rxedges.llm.ordered import free_name
from rxedges.llm.queries import tokenizer_file
from rxedges.llm.sampling import held_out
from rxedges.session import Workspace


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars, where present, as the length of the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and texts without letters go."""
    return language.keep_identified(docs, language.train(docs.where(~held_out())))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of long line runs; those of which nothing is left go."""
    removed = free_name(docs, "lines_removed")
    cleaned = lines.remove_later_copies(docs, removed_as=removed)
    left = (F.col(removed) == 0) | F.col("text").rlike(r"\S")
    return _recounted(cleaned.where(left).drop(removed))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, words=4, max_distance=4)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data and credentials masked by their kind."""
    return _recounted(pii.mask(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language identification", identified_languages),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("personal data", without_personal_data),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table below ``data_dir``."""
    ws = Workspace(spark)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = ws.write(stage(spark, docs, data_dir), f"stage_{number}")
    return docs
