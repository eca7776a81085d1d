"""Removal of line runs that repeat across or within documents.

Each document is a sequence of line ids (hashes). Prefix doubling names every
block of 2, 4, 8, ... lines from two names of half the length, so any run of lines
is named by two blocks that cover it. Places with equal names form one interval
of the suffix array: suffixes that share that prefix. Of every interval the first
place stays and later ones are deleted.

The order of suffixes inside an interval is never built: nothing depends on it,
and sorting an interval with a third of all lines would be one task's work. All
steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxedges.session import Workspace

NULL_KEY = -(1 << 63)
KEY = ["id_key", "text_key"]


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with KEY: documents that agree in id and text count as one."""
    return docs.withColumns({"id_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_KEY)),
                             "text_key": F.xxhash64("text")})


def later_copies(docs: DataFrame, min_words: int = 50, ws: Workspace | None = None) -> DataFrame:
    """Rows (KEY, cuts): per document the line ranges [first, end) that repeat earlier text.

    A range is made of runs of whole lines with at least ``min_words`` words in all
    that also occur at an earlier place: in a document with a smaller id, or
    further up in the same one. Documents without such runs have no row.
    """
    ws = ws or Workspace(docs.sparkSession)
    lines = F.transform(F.split("text", "\n", -1), lambda x: F.struct(
        F.xxhash64(x).alias("line"), F.regexp_count(x, F.lit(r"\S+")).alias("words")))
    ids = ws.write(_keyed(docs.select("doc_id", "text").where("text is not null")).select(*KEY, lines.alias("lines"))
                   .dropDuplicates(KEY), "line_ids")
    every = ids.select(*KEY, F.posexplode("lines").alias("at", "l")).select(*KEY, "at", "l.*")
    # Only unbroken stretches of repeated lines with enough words can hold a repeated run.
    # (Written first, as Spark can split a hot line's rows in a join only if neither side is still being grouped.)
    repeated = ws.write(every.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line"), "repeated_lines")
    by_place = Window.partitionBy(*KEY).orderBy("at")
    stretch = [*KEY, "stretch"]
    stretches = (every.join(repeated, "line").withColumn("stretch", F.col("at") - F.row_number().over(by_place))
                 .groupBy(*stretch).agg(F.sort_array(F.collect_list(F.struct("at", "line", "words"))).alias("lines"))
                 .where(F.aggregate("lines", F.lit(0), lambda s, x: s + x["words"]) >= min_words))
    stretches = ws.write(stretches.withColumn("first", F.col("lines")[0]["at"]), "repeated_stretches")

    # From every border between lines, the shortest run with enough words down from it and up from it.
    borders = (stretches.select(*stretch, F.posexplode(F.concat(
        F.col("lines.words"), F.array(F.lit(0)))).alias("border", "words"))
        .withColumn("before", F.sum("words").over(Window.partitionBy(*stretch).orderBy("border")) - F.col("words")))
    down = Window.partitionBy(*stretch).orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_words)
    up = Window.partitionBy(*stretch).orderBy("before").rangeBetween(Window.unboundedPreceding, -min_words)
    runs = (borders.withColumns({"end": F.min("border").over(down), "start": F.max("border").over(up)})
            .select(*stretch, F.explode(F.array(F.struct(F.col("border").alias("start"), "end"),
                                                F.struct("start", F.col("border").alias("end")))).alias("run"))
            .where("run.start is not null and run.end is not null")
            .groupBy(*stretch).agg(F.collect_set("run").alias("runs")))

    def doubled(names, step):
        """Names of blocks twice as long as those of the last level."""
        last = F.element_at(names, -1)
        half = F.pow(F.lit(2), step).cast("int")
        return F.concat(names, F.array(F.transform(
            F.slice(last, 1, F.greatest(F.size(last) - half, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(last, i + half)))))

    levels = F.floor(F.log2(F.size("lines"))).cast("int")
    names = F.when(levels > 0, F.aggregate(F.sequence(F.lit(0), levels - 1), F.array(F.col("lines.line")), doubled)
                   ).otherwise(F.array(F.col("lines.line")))

    def named(run):
        size = run["end"] - run["start"]
        level = F.floor(F.log2(size)).cast("int")
        block = F.get(F.col("names"), level)
        return F.struct(size.alias("size"), F.get(block, run["start"]).alias("head"),
                        F.get(block, run["end"] - F.pow(F.lit(2), level).cast("int")).alias("tail"),
                        (F.col("first") + run["start"]).alias("at"))

    places = ws.write(stretches.join(runs, stretch).withColumn("names", names)
                      .select(*KEY, F.explode(F.transform("runs", named)).alias("r")).select(*KEY, "r.*"), "named_runs")
    name = ["size", "head", "tail"]
    place = F.struct(*KEY, "at")
    first = ws.write(places.groupBy(*name).agg(F.min(place).alias("original"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "first_places")
    later = (places.join(first, name).where(place > F.col("original"))
             .select(*KEY, F.col("at").alias("start"), (F.col("at") + F.col("size")).alias("end")))
    # Overlapping ranges are merged, so a document's cuts are few.
    in_order = Window.partitionBy(*KEY).orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("opens", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
            .withColumn("cut", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*KEY, "cut").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")))


def remove_later_copies(docs: DataFrame, min_words: int = 50, removed_as: str = "lines_removed") -> DataFrame:
    """The input rows, ``text`` without later copies of repeated runs, and the number of lines removed.

    Every row stays, with an empty text if all its lines go; the first copy of each
    run stays whole. Null and empty texts are unchanged. Rows that repeat id and
    text are one document and come out alike; a null id sorts before all others.
    """
    cuts = later_copies(docs, min_words).withColumnsRenamed({"id_key": "cut_id", "text_key": "cut_text"})
    own = [c for c in docs.columns if c != removed_as]
    row = _keyed(docs.select(F.struct(*own).alias("__row"), "doc_id", "text")).drop("doc_id")
    joined = row.join(cuts.hint("shuffle_hash"), (F.col("id_key") == F.col("cut_id")) & (F.col("text_key") == F.col("cut_text")), "left")
    kept = F.filter(F.split("text", "\n", -1),
                    lambda _, i: ~F.exists("cuts", lambda c: (i >= c["start"]) & (i < c["end"])))
    removed = F.aggregate("cuts", F.lit(0), lambda n, c: n + (c["end"] - c["start"]).cast("int"))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == "text" else F.col("__row")[c].alias(c) for c in own],
                         F.coalesce(removed, F.lit(0)).alias(removed_as))
