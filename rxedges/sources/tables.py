"""Input tables with fixed schemas.

Every input is read with a declared schema, never inferred, so a changed file
fails loudly instead of silently changing types downstream. Each table is one
Parquet dataset named ``<name>.parquet`` below a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, TS, B = T.StringType(), T.LongType(), T.TimestampType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "label_files": _schema(("path", S), ("modification_time", TS), ("length", L), ("content", B)),
    "ema_medicines": _schema(
        ("row_no", L), ("category", S), ("medicine_name", S), ("inn_common_name", S),
        ("active_substance", S), ("therapeutic_area", S), ("product_number", S),
        ("authorisation_status", S), ("condition_indication", S),
        ("marketing_authorisation_date", TS), ("revision_date", TS), ("url", S),
    ),
    "pmda_approvals": _schema(
        ("row_no", L), ("approval_id", S), ("approval_date", S), ("category", S),
        ("brand_name", S), ("active_ingredient", S), ("applicant", S),
        ("indications", S), ("remarks", S),
    ),
    "model_replies": _schema(
        ("reply_id", L), ("task", S), ("source", S), ("subject", S), ("drug_name", S),
        ("reply", S), ("status", S), ("model", S), ("requested_at", TS), ("received_at", TS),
    ),
    "disease_nodes": _schema(("id", S), ("name", S), ("category", S), ("provided_by", S)),
    "disease_edges": _schema(("subject", S), ("predicate", S), ("object", S), ("knowledge_source", S)),
    "concept_synonyms": _schema(("curie", S), ("label", S), ("synonym", S), ("concept_type", S)),
    "concept_equivalents": _schema(("curie", S), ("canonical_id", S), ("canonical_label", S)),
    "drug_overrides": _schema(("row_no", L), ("source", S), ("name", S), ("curie", S), ("curie_label", S)),
    "target_entities": _schema(("entity_type", S), ("curie", S), ("label", S)),
    "reference_pairs": _schema(("kg", S), ("drug", S), ("disease", S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def arriving_files(data_dir: str, name: str) -> str:
    """The table's files as a source for streams, be the table a folder of files or a single one.

    A stream takes a single file only by a pattern, so the last letter is written as one.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


class TablesBefore(Tables):
    """The tables as they stood at ``moment``: labels modified and replies received before it, all else whole."""

    ARRIVALS = {"label_files": "modification_time", "model_replies": "received_at"}

    def __init__(self, spark: SparkSession, data_dir: str, moment: str):
        super().__init__(spark, data_dir)
        self.moment = moment

    def __getattr__(self, name: str) -> DataFrame:
        table = super().__getattr__(name)
        if name not in self.ARRIVALS:
            return table
        return table.where(F.col(self.ARRIVALS[name]) < F.lit(self.moment).cast("timestamp"))
