"""Label table maintenance: current versions, version history, corpus profile.

The current-label table keeps one row per set id. Merging is an aggregate
over the union of the table and the new rows with a total order (highest
version, then latest modification time, then smallest path), so it is
associative, commutative and idempotent: batches merged in any order or
grouping, or merged twice, give the same table as one run over all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxedges.functions.text import folder_name
from rxedges.sources.label_archives import is_junk

CURRENT_COLUMNS = ["set_id", "version", "path", "effective_date", "ingredients", "indications_text",
                   "contraindications_text", "modification_time"]


def version_order() -> Column:
    """Smallest first = preferred: has a version, highest version, latest file, smallest path."""
    return F.struct(
        F.col("version").isNull().alias("no_version"),
        (-F.col("version")).alias("neg_version"),
        (-F.unix_micros("modification_time")).alias("neg_time"),
        F.col("path"),
    )


def with_modification_time(labels: DataFrame, label_files: DataFrame) -> DataFrame:
    return labels.join(label_files.select("path", "modification_time"), "path", "left")


def merge_latest(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert labels into the current-label table keyed by set_id."""
    rows = new_rows.where(F.col("set_id").isNotNull()).select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    best = rows.groupBy("set_id").agg(F.min_by(F.struct(*CURRENT_COLUMNS), version_order()).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in CURRENT_COLUMNS])


def version_history(labels: DataFrame, label_files: DataFrame) -> DataFrame:
    """Per (set_id, version): paths, first seen, and whether indication text changed."""
    rows = with_modification_time(
        labels.where(F.col("set_id").isNotNull() & F.col("version").isNotNull()), label_files
    )
    per_version = rows.groupBy("set_id", "version").agg(
        F.count(F.lit(1)).alias("paths"),
        F.min("modification_time").alias("first_seen"),
        F.min_by("indications_text", "path").alias("text"),
    )
    w = Window.partitionBy("set_id").orderBy("version")
    previous = F.lag("text").over(w)
    first = F.lag("version").over(w).isNull()
    return per_version.select(
        "set_id", "version", "paths", "first_seen",
        F.when(first, F.lit(None).cast("boolean")).otherwise(~F.col("text").eqNullSafe(previous)).alias(
            "indications_changed"),
    )


def corpus_profile(label_files: DataFrame, parsed: DataFrame, labels: DataFrame) -> DataFrame:
    """Per archive folder: files, junk, unreadable archives, labels, labels without indications."""
    files = label_files.select("path", "length", folder_name("path").alias("folder"),
                               is_junk("path").alias("junk"))
    status = parsed.select("path", "status")
    mined = labels.select("path", "set_id", "indications_text")
    rows = files.join(status, "path", "left").join(mined, "path", "left")
    return rows.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("junk")).alias("junk"),
        F.count_if(~F.col("junk") & (F.col("status") != "ok")).alias("bad"),
        F.count_if(F.col("status") == "ok").alias("labels"),
        F.count_if((F.col("status") == "ok") & F.coalesce(F.col("indications_text") == "", F.lit(True))).alias(
            "no_indications"),
        F.countDistinct("set_id").alias("distinct_sets"),
        F.sum("length").cast("bigint").alias("bytes"),
    )


def ingredient_drift(labels: DataFrame) -> DataFrame:
    """Versions whose active-ingredient set differs from the next lower version of the same set id."""
    per_version = labels.where(F.col("set_id").isNotNull() & F.col("version").isNotNull()).groupBy(
        "set_id", "version").agg(F.min_by("ingredients", "path").alias("ingredients"))
    w = Window.partitionBy("set_id").orderBy("version")
    with_prev = per_version.select(
        "set_id", "version", "ingredients",
        F.lag("version").over(w).alias("previous_version"),
        F.lag("ingredients").over(w).alias("previous"),
    ).where(F.col("previous_version").isNotNull())
    return with_prev.select(
        "set_id", "version", "previous_version",
        F.array_sort(F.array_except("ingredients", "previous")).alias("added"),
        F.array_sort(F.array_except("previous", "ingredients")).alias("removed"),
    ).where((F.size("added") > 0) | (F.size("removed") > 0))


def disease_changes(passages: DataFrame, diseases: DataFrame) -> DataFrame:
    """Diseases that each version's passage adds or drops against that of the next lower version.

    ``passages`` has one row per (set_id, indication, version), also where no disease was
    found; ``diseases`` has the distinct disease_id of each.
    """
    label = ["set_id", "indication"]
    w = Window.partitionBy(*label).orderBy("version")
    neighbours = passages.select(*label, "version", F.lag("version").over(w).alias("lower"), F.lead("version").over(w).alias("higher"))
    # A disease counts for its own version and, as the state before, for the next one.
    sides = F.array(F.struct(F.col("version"), F.col("lower").alias("previous_version"), F.lit(1).alias("side")),
                    F.struct(F.col("higher").alias("version"), F.col("version").alias("previous_version"), F.lit(-1).alias("side")))
    compared = (diseases.join(neighbours, [*label, "version"]).select(*label, "disease_id", F.inline(sides))
                .where("version is not null and previous_version is not null"))
    return compared.groupBy("set_id", "version", "indication", "disease_id", "previous_version").agg(F.sum("side").alias("side")).where(
        "side <> 0").select("set_id", "version", "indication", "disease_id",
                            F.when(F.col("side") > 0, "added").otherwise("removed").alias("change"), "previous_version")


def section_lengths(sections: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per section code: labels having it, empty ones, and its length in tokens (estimated quantiles)."""
    found = sections.where(F.col("section_id").isNotNull() | F.col("text").isNotNull()).select(
        "code", F.size(F.split(F.col("text"), " ")).alias("n"), (F.col("text") == "").alias("empty"))
    tokens = F.when(F.col("empty"), F.lit(0)).otherwise(F.col("n"))
    q = F.percentile_approx(tokens, [0.5, 0.95], accuracy)
    return found.groupBy("code").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if("empty").alias("empty"),
        F.min(tokens).alias("min_tokens"), q[0].alias("median_tokens"), q[1].alias("p95_tokens"),
        F.max(tokens).alias("max_tokens"),
    )
