"""The corpus operators as jobs over a folder of tables, with production settings.

Every function takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` whole
and returns the operator's full result as plain columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.llm import language, lines, packing, pieces, pii, quality, search, simhash, vectors, warc
from rxedges.llm.sampling import held_out
from rxedges.session import Workspace


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of line runs of 50 words or more."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_later_copies(docs).select("doc_id", "lines_removed", "text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    return search.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas, by kind and then start."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the rule-based spans, and all spans."""
    found = pii.find(_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"), counts[4])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives with revisit records, and read back."""
    ws = Workspace(spark)
    warc.write_archives(_table(spark, data_dir, "pages"), ws.path("archives"), ws=ws)
    records = warc.restore_revisits(warc.read_archives(spark, ws.path("archives")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    featured = Workspace(spark).write(quality.with_features(_table(spark, data_dir, "documents")), "text_features")
    model = quality.train(featured.where(~held_out()), _table(spark, data_dir, "labels"))
    return quality.score(featured, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of 0.93 or more."""
    return vectors.near_duplicates(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in at most four bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    table = pieces.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    return pieces.decode(pieces.encode(_table(spark, data_dir, "documents"), table), table)
