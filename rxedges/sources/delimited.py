"""Delimited text export: tab-separated files with a header line.

Values are rendered as text first (booleans as ``True``/``False``, nulls as
empty text), then written with a quote character: a field holding a tab,
newline, carriage return or double quote is enclosed in double quotes with
inner quotes doubled, so the files read back to the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.operators.intake import MISSING_TOKENS
from rxedges.session import Workspace

TSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "header": "true", "nullValue": "",
               "emptyValue": "", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def as_text(df: DataFrame) -> DataFrame:
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype == "boolean":
            c = F.when(c, "True").when(~c, "False")
        elif dtype != "string":
            c = c.cast("string")
        cols.append(F.coalesce(c, F.lit("")).alias(name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as text TSV files under ``path``; returns the rows as written."""
    text = as_text(df)
    text.write.mode("overwrite").options(**TSV_OPTIONS).csv(path)
    return text


def read_tsv(spark, path: str, columns: list[str]) -> DataFrame:
    """Read files written by ``write_tsv`` back as text columns (empty text stays empty)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = spark.read.options(**TSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_delimited(spark, path: str, schema: str, sep: str = ",", na_tokens: list[str] | None = None) -> DataFrame:
    """Headed CSV or TSV files with a declared schema; missing-value tokens in string columns read as null.

    Quoted fields may span lines. Nothing is inferred: columns come from ``schema`` in file order.
    """
    tokens = MISSING_TOKENS if na_tokens is None else na_tokens
    df = (spark.read.schema(schema).option("header", "true").option("sep", sep).option("multiLine", "true")
          .option("quote", '"').option("escape", '"').csv(path))
    return df.select(*[
        F.when(~F.col(f"`{name}`").isin(tokens), F.col(f"`{name}`")).alias(name) if dtype == "string"
        else F.col(f"`{name}`")
        for name, dtype in df.dtypes
    ])


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, missing and distinct values, and the characters of all values as text.

    Values are counted before they are gathered by column, so a frequent one is one row by then.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"`{name}`").cast("string").alias("value")) for name in df.columns
    ])).alias("cell")).select("cell.*")
    found = cells.groupBy("field", "value").agg(F.count("*").alias("n")).groupBy("field").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"), F.sum(F.length("value") * F.col("n")).alias("characters"))
    fields = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, df.columns))).alias("field"))
    return fields.join(found, "field", "left").na.fill(0)


def load_and_profile(spark, files: dict[str, tuple], ws: Workspace) -> DataFrame:
    """Write one typed table per dataset of ``files`` (name to path, separator and schema); returns their column profiles."""
    profiles = [column_profile(ws.write(read_delimited(spark, path, schema, sep), name)).select(
        F.lit(name).alias("dataset"), "field", "rows", "missing", "distinct_values", "characters")
        for name, (path, sep, schema) in files.items()]
    return reduce(DataFrame.unionByName, profiles)
