"""Names looked up as if still being typed: the last word may be the beginning of a synonym's word.

A prefix search needs no table of prefixes. The synonyms' words are sorted once; the words
that begin with a given text then lie side by side, between the place of that text and
the place of its last possible continuation. Both places come from one sort of words and borders together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxedges.functions.text import normal_form
from rxedges.operators.linking import curie_labels, synonym_forms
from rxedges.session import Workspace

AFTER_ALL = "~"  # sorts after every character of a normal form


def words_by_prefix(words: DataFrame, prefixes: DataFrame, ws: Workspace) -> DataFrame:
    """(kind, prefix, word) for every word that begins with a prefix of its kind.

    ``words`` (kind, word) and ``prefixes`` (kind, prefix) hold distinct rows. The places come from a range-partitioned
    sort: counts within each task, and one row for each task to add them up.
    """
    marks = words.select("kind", F.col("word").alias("text"), F.lit(1).alias("is_word"), F.lit(None).cast("string").alias("prefix"))
    for border in (F.col("prefix"), F.concat("prefix", F.lit(AFTER_ALL))):
        marks = marks.unionByName(prefixes.select("kind", border.alias("text"), F.lit(0).alias("is_word"), "prefix"))
    order = ["kind", "text", "is_word"]
    placed = marks.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row"))
    placed = ws.write(placed, "sorted_words")
    in_task = Window.partitionBy("task").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("place", F.coalesce(F.sum("is_word").over(in_task), F.lit(0)))
    tasks = placed.sparkSession.createDataFrame(_running(placed.groupBy("task").agg(F.sum("is_word")).collect()), "task int, earlier long")
    placed = placed.join(F.broadcast(tasks), "task").withColumn("place", F.col("place") + F.col("earlier"))
    found = placed.where("is_word = 0").groupBy("kind", "prefix").agg(F.min("place").alias("first"), F.max("place").alias("end"))
    places = found.where("first < end").select("kind", "prefix", F.explode(F.expr("sequence(first, end - 1)")).alias("place"))
    return places.join(placed.where("is_word = 1").select("place", F.col("text").alias("word")), "place").drop("place")


def _running(counts: list) -> list[tuple[int, int]]:
    """Words before each task's first one."""
    before, total = [], 0
    for task, n in sorted(counts):
        before.append((task, total))
        total += n
    return before


def complete_names(names: DataFrame, synonyms: DataFrame, k: int = 30) -> DataFrame:
    """Up to k concepts per (concept_type, name) that has a synonym completing it.

    A synonym completes a name if its normal form has all the name's words but the last,
    and a word that begins with the last, in any order. Each concept counts with its best
    synonym, its ``completion``: the name itself, else the shortest, else the first by code points.
    Concepts rank by the same, ties by curie. Names are looked up by their rarest whole word; names of one word
    by the words that begin with it.
    """
    ws = Workspace(names.sparkSession)
    keyed = ws.write(names.select(F.col("concept_type").alias("kind"), "name", normal_form("name").alias("nf")).where("nf <> ''")
                     .distinct(), "names_to_complete")
    forms = ws.write(synonym_forms(synonyms).select(F.col("concept_type").alias("kind"), F.col("nf").alias("completion"), "curie")
                     .distinct(), "completion_forms")
    held = forms.select("kind", "completion").distinct().select(
        "kind", "completion", F.array_distinct(F.split("completion", " ")).alias("words"))
    held = held.select("*", F.explode("words").alias("word"))
    frequency = held.groupBy("kind", "word").agg(F.count("*").alias("n"))

    typed = keyed.select("kind", "nf", F.split("nf", " ").alias("t")).distinct().select(
        "kind", "nf", F.array_distinct(F.slice("t", F.lit(1), F.size("t") - 1)).alias("whole"), F.element_at("t", -1).alias("prefix"))
    rarest = typed.select("kind", "nf", F.explode("whole").alias("word")).join(frequency, ["kind", "word"], "left").groupBy(
        "kind", "nf").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("r")).select("kind", "nf", F.col("r.word").alias("word"))
    single = typed.where(F.size("whole") == 0)
    begun = words_by_prefix(frequency.select("kind", "word"), single.select("kind", "prefix").distinct(), ws)
    probes = typed.join(rarest, ["kind", "nf"]).select("kind", "word", "nf", "whole", "prefix").unionByName(
        single.join(begun, ["kind", "prefix"]).select("kind", "word", "nf", "whole", "prefix"))

    found = probes.join(held, ["kind", "word"]).where(
        (F.size(F.array_except("whole", "words")) == 0) & F.exists("words", lambda w: w.startswith(F.col("prefix"))))
    quality = F.struct((F.col("completion") != F.col("nf")).alias("longer"), F.length("completion").alias("chars"), "completion")
    best = found.select("kind", "nf", "completion").join(forms, ["kind", "completion"]).groupBy("kind", "nf", "curie").agg(
        F.min(quality).alias("q"))
    order = Window.partitionBy("kind", "nf").orderBy("q.longer", "q.chars", "curie")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    labels = curie_labels(synonyms).withColumnRenamed("concept_type", "kind")
    return keyed.join(ranked, ["kind", "nf"]).join(labels, ["kind", "curie"], "left").select(
        F.col("kind").alias("concept_type"), "name", "rank", "curie", "label", F.col("q.completion").alias("completion"))
