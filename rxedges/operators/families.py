"""Families of near-identical passages, by the runs of words they share.

Equal texts are compared once. Of every text only its rarest runs are joined: so
many that two texts similar enough must share one of them. Pairs found that way
are then compared by all their runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.functions.text import normal_form
from rxedges.operators.components import connected_components
from rxedges.operators.replies import LIST_TASKS
from rxedges.session import Workspace

PASSAGE = ["source", "polarity", "passage_key"]


def comparable_texts(cut: DataFrame, similarity: float, ws: Workspace) -> DataFrame:
    """Pairs (a, b) of ``cut`` (id, polarity, runs) that could be similar, judged by a few runs and 64 marks of each text."""
    each = cut.select("id", "polarity", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    common = each.groupBy("polarity", "run").agg(F.count("*").alias("texts"))
    # Similar texts share at least this part of their runs, so one of the others or the next one is among them.
    needed = F.ceil(F.lit(similarity) * F.col("size") - 1e-9)
    # Every run flips one mark, so two texts differ in at least as many runs as marks.
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("run"), F.lit(64)).cast("int"))
    rarest = each.join(common, ["polarity", "run"]).groupBy("id", "polarity", "size").agg(
        F.sort_array(F.collect_list(F.struct("texts", "run"))).alias("ranked"), F.bit_xor(mark).alias("marks")).select(
        "id", "polarity", "size", "marks",
        F.posexplode(F.slice("ranked", F.lit(1), (F.col("size") - needed + 1).cast("int"))).alias("place", "r"))
    rare = ws.write(rarest.where("r.texts > 1").select(
        "id", "polarity", "size", "marks", "r.run", (F.col("size") - F.col("place")).alias("left")), "rare_runs")
    a, b = rare.alias("a"), rare.alias("b")
    both = F.col("a.size") + F.col("b.size")
    # Runs have one order in all texts, so from the first shared one on both texts must have enough left to be similar.
    enough = F.least("a.left", "b.left") >= both * (similarity / (1 + similarity)) - 1e-9
    alike = F.bit_count(F.col("a.marks").bitwiseXOR(F.col("b.marks"))) <= both * ((1 - similarity) / (1 + similarity)) + 1e-9
    return a.join(b, (F.col("a.polarity") == F.col("b.polarity")) & (F.col("a.run") == F.col("b.run"))
                  & (F.col("a.id") < F.col("b.id")) & enough & alike).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_copies(texts: DataFrame, similarity: float, run_words: int, ws: Workspace) -> DataFrame:
    """Pairs (a, b) of ``texts`` (id, polarity, form) that share enough of the runs found in either."""
    words = F.split("form", " ")
    whole = F.size("words") < run_words
    runs = F.when(whole, F.array("form")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - run_words, F.lit(0))),
        lambda at: F.array_join(F.slice("words", at + 1, run_words), " ")))
    cut = ws.write(texts.withColumn("words", words).select("id", "polarity", F.array_distinct(runs).alias("runs")), "text_runs")
    sides = comparable_texts(cut, similarity, ws).join(cut.select(F.col("id").alias("a"), F.col("runs").alias("a_runs")), "a").join(
        cut.select(F.col("id").alias("b"), F.col("runs").alias("b_runs")), "b")
    shared = F.size(F.array_intersect("a_runs", "b_runs"))
    return sides.where(shared / (F.size("a_runs") + F.size("b_runs") - shared) >= similarity).select("a", "b")


def passage_families(passages: DataFrame, answers: DataFrame, ws: Workspace, similarity: float = 0.9,
                     run_words: int = 3) -> DataFrame:
    """Every passage with its family's first passage, size and number of different answers.

    ``answers`` has one row per passage with a reply (source, polarity, passage_key)
    and its sorted disease ids. A passage without any word stands alone.
    """
    form = normal_form("text")
    own = F.concat_ws("/", *PASSAGE)
    rows = passages.select(*PASSAGE, form.alias("form")).withColumn(
        "id", F.sha2(F.when(F.col("form") == "", own).otherwise(F.concat_ws("/", "polarity", "form")), 256))
    texts = rows.where("form <> ''").select("id", "polarity", "form").dropDuplicates(["id"])
    groups = connected_components(near_copies(texts, similarity, run_words, ws), ws, "families")
    members = ws.write(rows.drop("form").join(groups, "id", "left").join(answers, PASSAGE, "left").select(
        *PASSAGE, F.coalesce("component", "id").alias("family"), "disease_ids"), "family_members")
    families = members.groupBy("family").agg(
        F.min(F.struct("source", "passage_key")).alias("lead"), F.count("*").alias("members"),
        F.countDistinct("disease_ids").alias("answers"))
    return members.join(families, "family").select(
        *PASSAGE, F.col("lead.source").alias("lead_source"), F.col("lead.passage_key").alias("lead_key"), "members", "answers")


def reply_answers(current: DataFrame, mentions: DataFrame, disease_links: DataFrame) -> DataFrame:
    """(source, polarity, passage_key, disease_ids) for every passage with a current list reply.

    ``mentions`` has these keys and disease_name. A reply without linked diseases has an empty array.
    """
    polarity = F.create_map(*[F.lit(x) for pair in LIST_TASKS.items() for x in pair])
    replied = current.where(F.col("task").isin(*LIST_TASKS)).select(
        "source", F.element_at(polarity, F.col("task")).alias("polarity"), F.col("subject").alias("passage_key"))
    ids = mentions.join(disease_links.select(F.col("name").alias("disease_name"), "canonical_id"), "disease_name")
    linked = ids.groupBy(*PASSAGE).agg(F.array_sort(F.collect_set("canonical_id")).alias("disease_ids"))
    return replied.join(linked, PASSAGE, "left").withColumn(
        "disease_ids", F.coalesce("disease_ids", F.array().cast("array<string>")))
