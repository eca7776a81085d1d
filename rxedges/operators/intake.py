"""Regulator tables and labels to indication and contraindication passages.

A passage is the text a model reads: one drug (or ingredient set) and one
free-text indication or contraindication section, keyed by source, polarity
and passage key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxedges.functions.text import col

# Tokens a delimited-file reader treats as a missing value (compared exactly).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "n/a", "NA", "NULL", "null",
    "NaN", "-NaN", "nan", "-nan", "None",
]

SOURCES = ("FDA", "EMA", "PMDA")
INDICATION, CONTRAINDICATION = "indication", "contraindication"
PASSAGE_COLUMNS = ["source", "polarity", "passage_key", "drug_name", "text"]


def missing(c: Column | str) -> Column:
    """Null or one of the delimited-file missing-value tokens."""
    c = col(c)
    return c.isNull() | c.isin(MISSING_TOKENS)


def as_null_if_missing(c: Column | str) -> Column:
    c = col(c)
    return F.when(~missing(c), c)


def source_rank(source: Column | str) -> Column:
    """FDA first, then EMA, then PMDA: the order in which lists are merged."""
    s = col(source)
    return F.when(s == "FDA", 0).when(s == "EMA", 1).when(s == "PMDA", 2).otherwise(3)


def ema_intake(ema: DataFrame) -> DataFrame:
    """Authorised human medicines; category and status compared exactly."""
    return ema.where((F.col("category") == "Human") & (F.col("authorisation_status") == "Authorised")).select(
        "row_no",
        F.col("product_number").alias("passage_key"),
        F.col("inn_common_name").alias("drug_name"),
        F.col("condition_indication").alias("text"),
    )


def ema_not_refused(ema: DataFrame) -> DataFrame:
    """Older intake rule: human rows whose status is anything but Refused (null passes)."""
    return ema.where((F.col("category") == "Human") & ~F.col("authorisation_status").eqNullSafe("Refused")).select(
        "row_no",
        F.col("product_number").alias("passage_key"),
        F.upper("inn_common_name").alias("drug_name"),
        F.coalesce(F.col("condition_indication"), F.lit("NA")).alias("text"),
    )


def pmda_intake(pmda: DataFrame) -> DataFrame:
    """Approvals with both an ingredient and indication text (missing tokens read as null)."""
    return pmda.where(~missing("active_ingredient") & ~missing("indications")).select(
        "row_no",
        F.col("approval_id").alias("passage_key"),
        F.col("active_ingredient").alias("drug_name"),
        F.col("indications").alias("text"),
    )


def _first_by_key(rows: DataFrame, order: Column) -> DataFrame:
    """One row per (source, polarity, passage_key): the row with the smallest order key."""
    picked = rows.groupBy("source", "polarity", "passage_key").agg(
        F.min_by(F.struct("drug_name", "text"), order).alias("p")
    )
    return picked.select("source", "polarity", "passage_key", "p.drug_name", "p.text")


def label_key() -> Column:
    """The passage key of a label, ``set_id:version``; null if either is."""
    return F.concat("set_id", F.lit(":"), F.col("version").cast("string"))


def fda_passages(labels: DataFrame) -> DataFrame:
    """Label rows to FDA passages keyed ``set_id:version``; smallest path wins a key."""
    keyed = labels.where(F.col("set_id").isNotNull() & F.col("version").isNotNull()).select(
        "path",
        label_key().alias("passage_key"),
        F.array_join("ingredients", ", ").alias("drug_name"),
        "indications_text", "contraindications_text",
    )
    both = keyed.select(
        "path", "passage_key", "drug_name",
        F.explode(F.array(
            F.struct(F.lit(INDICATION).alias("polarity"), F.col("indications_text").alias("text")),
            F.struct(F.lit(CONTRAINDICATION).alias("polarity"), F.col("contraindications_text").alias("text")),
        )).alias("p"),
    ).select(F.lit("FDA").alias("source"), "p.polarity", "passage_key", "drug_name", "p.text", "path")
    return _first_by_key(both, F.col("path"))


def table_passages(intake: DataFrame, source: str) -> DataFrame:
    """EMA or PMDA intake rows to indication passages; smallest row_no wins a key."""
    rows = intake.select(
        F.lit(source).alias("source"), F.lit(INDICATION).alias("polarity"),
        "passage_key", "drug_name", "text", "row_no",
    )
    picked = _first_by_key(rows, F.col("row_no"))
    return picked.where(F.col("drug_name").isNotNull())


def passage_corpus(labels: DataFrame, ema: DataFrame, pmda: DataFrame) -> DataFrame:
    """All passages of the three regulators in one schema; empty texts dropped."""
    corpus = (
        fda_passages(labels)
        .unionByName(table_passages(ema_intake(ema), "EMA"))
        .unionByName(table_passages(pmda_intake(pmda), "PMDA"))
    )
    return corpus.where(F.col("text").isNotNull() & (F.col("text") != "")).select(*PASSAGE_COLUMNS)


def source_profile(ema: DataFrame, pmda: DataFrame) -> DataFrame:
    """Intake counts per regulator table."""
    e = ema.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.upper(F.trim("inn_common_name"))).alias("distinct_drugs"),
        F.count_if(F.col("category") == "Human").alias("human_rows"),
        F.count_if((F.col("category") == "Human") & ~F.col("authorisation_status").eqNullSafe("Refused")).alias(
            "not_refused_rows"),
        F.count_if((F.col("category") == "Human") & (F.col("authorisation_status") == "Authorised")).alias(
            "kept_rows"),
    ).select(F.lit("EMA").alias("source"), "*")
    p = pmda.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.upper(F.trim(as_null_if_missing("active_ingredient")))).alias("distinct_drugs"),
        F.lit(None).cast("bigint").alias("human_rows"),
        F.lit(None).cast("bigint").alias("not_refused_rows"),
        F.count_if(~missing("active_ingredient") & ~missing("indications")).alias("kept_rows"),
    ).select(F.lit("PMDA").alias("source"), "*")
    return e.unionByName(p)


# SQL over the input tables stating the same results, used to test the jobs above.
EMA_INTAKE_SQL = """
SELECT row_no, product_number AS passage_key, inn_common_name AS drug_name, condition_indication AS text
FROM ema_medicines
WHERE category = 'Human' AND authorisation_status = 'Authorised'
"""

EMA_NOT_REFUSED_SQL = """
SELECT row_no, product_number AS passage_key, upper(inn_common_name) AS drug_name,
       coalesce(condition_indication, 'NA') AS text
FROM ema_medicines
WHERE category = 'Human' AND authorisation_status IS DISTINCT FROM 'Refused'
"""

PMDA_INTAKE_SQL = """
SELECT row_no, approval_id AS passage_key, active_ingredient AS drug_name, indications AS text
FROM pmda_approvals
WHERE active_ingredient IS NOT NULL AND indications IS NOT NULL
  AND active_ingredient NOT IN ('', '#N/A', '#N/A N/A', '#NA', '<NA>', 'N/A', 'n/a', 'NA', 'NULL', 'null',
                                'NaN', '-NaN', 'nan', '-nan', 'None')
  AND indications NOT IN ('', '#N/A', '#N/A N/A', '#NA', '<NA>', 'N/A', 'n/a', 'NA', 'NULL', 'null',
                          'NaN', '-NaN', 'nan', '-nan', 'None')
"""

SOURCE_PROFILE_SQL = """
SELECT 'EMA' AS source, count(*) AS rows, count(DISTINCT upper(trim(inn_common_name))) AS distinct_drugs,
       count(*) FILTER (WHERE category = 'Human') AS human_rows,
       count(*) FILTER (WHERE category = 'Human' AND authorisation_status IS DISTINCT FROM 'Refused')
           AS not_refused_rows,
       count(*) FILTER (WHERE category = 'Human' AND authorisation_status = 'Authorised') AS kept_rows
FROM ema_medicines
UNION ALL
SELECT 'PMDA', count(*),
       count(DISTINCT CASE WHEN active_ingredient NOT IN ('', '#N/A', '#N/A N/A', '#NA', '<NA>', 'N/A', 'n/a',
                      'NA', 'NULL', 'null', 'NaN', '-NaN', 'nan', '-nan', 'None')
                      THEN upper(trim(active_ingredient)) END),
       NULL, NULL,
       count(*) FILTER (WHERE active_ingredient IS NOT NULL AND indications IS NOT NULL
           AND active_ingredient NOT IN ('', '#N/A', '#N/A N/A', '#NA', '<NA>', 'N/A', 'n/a', 'NA', 'NULL',
                                         'null', 'NaN', '-NaN', 'nan', '-nan', 'None')
           AND indications NOT IN ('', '#N/A', '#N/A N/A', '#NA', '<NA>', 'N/A', 'n/a', 'NA', 'NULL', 'null',
                                   'NaN', '-NaN', 'nan', '-nan', 'None'))
FROM pmda_approvals
"""
