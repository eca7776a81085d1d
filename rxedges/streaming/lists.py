"""Both drug-disease lists kept up to date while labels and model replies stream in.

Two stateful steps, each touching only the keys that new rows concern:

1. Per passage: its best label row and its current reply. When either changes, what the passage supported
   so far is withdrawn and what it supports now is added, both as linked mentions.
2. Per pair: the passages that support it. Their number and the first mention's labels are written
   whenever they change; a pair without support is marked as gone.

Both steps keep maxima and minima over total orders, so the final table doesn't depend on
the order or the batches in which rows arrive, and rows that arrive again change nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from rxedges.functions.text import clean_item, normal_form
from rxedges.operators import linking as LK
from rxedges.operators.edges import PAIR, override_winners
from rxedges.operators.intake import CONTRAINDICATION, INDICATION, ema_intake, label_key, pmda_intake, source_rank, table_passages
from rxedges.operators.mentions import explode_pipe_list
from rxedges.operators.replies import LIST_TASKS
from rxedges.session import session_conf, ship_code
from rxedges.sources.tables import Tables
from rxedges.streaming.enrichment import STATE_STORE
from rxedges.streaming.labels import run_label_ingest
from rxedges.streaming.replies import read_reply_stream

PASSAGE = ["polarity", "source", "passage_key"]
PASSAGE_ROWS = "polarity string, source string, passage_key string, place string, drug_name string, usable boolean"
CHANGES = "polarity string, source string, passage_key string, version int, added boolean, drug_name string, reply string"
SUPPORT = ("drug_id string, disease_id string, indication boolean, source string, passage_key string, version int, added boolean, "
           "rank int, item_no int, drug_label string, disease_label string")
PAIRS = "drug_id string, disease_id string, indication boolean, drug_label string, disease_label string, passages long"


class PassageAnswers(StatefulProcessor):
    """Of each passage, the row with the smallest place and the latest reply; changes of what they say together."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("passage", "version int, place string, drug_name string, usable boolean, "
                                                     "asked long, reply_id long, reply string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        version, place, drug_name, usable, asked, reply_id, reply = self.state.get() if self.state.exists() else (0, *[None] * 6)
        before = (drug_name, reply) if usable and asked is not None else None
        for r in rows:
            if r.asked is None and (place is None or r.place < place):
                place, drug_name, usable = r.place, r.drug_name, r.usable
            elif r.asked is not None and (asked is None or (r.asked, r.reply_id) > (asked, reply_id)):
                asked, reply_id, reply = r.asked, r.reply_id, r.reply
        after = (drug_name, reply) if usable and asked is not None else None
        version += before != after
        self.state.update((version, place, drug_name, usable, asked, reply_id, reply))
        if before != after:
            for said, added in ((before, False), (after, True)):
                if said:
                    yield Row(polarity=key[0], source=key[1], passage_key=key[2], version=version, added=added, drug_name=said[0], reply=said[1])

    def close(self) -> None:
        pass


class PairSupport(StatefulProcessor):
    """Of each pair, the passages that support it; its new row whenever their number or the first one's labels change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.by_passage = handle.getMapState("by_passage", "source string, passage_key string",
                                             "rank int, item_no int, drug_label string, disease_label string")
        self.listed = handle.getValueState("listed", "passages long, rank int, passage_key string, source string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        passages, *first = self.listed.get() if self.listed.exists() else (0, None, None, None)
        latest = defaultdict(list)
        for r in rows:
            latest[r.source, r.passage_key].append(r)
        for passage, found in latest.items():
            version = max(r.version for r in found)
            added = [r for r in found if r.version == version and r.added]
            known = self.by_passage.containsKey(passage)
            passages += bool(added) - known
            if added:
                r = min(added, key=lambda r: r.item_no)
                self.by_passage.updateValue(passage, (r.rank, r.item_no, r.drug_label, r.disease_label))
                if first[0] is None or (r.rank, r.passage_key) < (first[0], first[1]):
                    first = [r.rank, r.passage_key, r.source]
            elif known:
                self.by_passage.removeKey(passage)
                if (first[2], first[1]) == passage:
                    first = [None, None, None]
                    if passages > 0:
                        rank, passage_key, source = min((value[0], k[1], k[0]) for k, value in self.by_passage.iterator())
                        first = [rank, passage_key, source]
        self.listed.update((passages, *first))
        labels = self.by_passage.getValue((first[2], first[1]))[2:] if passages else (None, None)
        yield Row(drug_id=key[0], disease_id=key[1], indication=key[2], drug_label=labels[0], disease_label=labels[1], passages=passages)

    def close(self) -> None:
        pass


def _label_passages(labels: DataFrame) -> DataFrame:
    """Label rows as passage rows, one for each polarity."""
    texts = F.array(*[F.struct(F.lit(polarity).alias("polarity"), F.coalesce(F.col(text) != "", F.lit(False)).alias("usable"))
                      for polarity, text in ((INDICATION, "indications_text"), (CONTRAINDICATION, "contraindications_text"))])
    rows = labels.select(label_key().alias("passage_key"), "path", F.array_join("ingredients", ", ").alias("drug_name"), F.explode(texts).alias("t"))
    return rows.where("passage_key is not null").select(
        "t.polarity", F.lit("FDA").alias("source"), "passage_key", F.col("path").alias("place"), "drug_name", "t.usable")


def _write_static(tables: Tables, root: str) -> None:
    """The tables that don't stream: EMA and PMDA passages, and the link of every normal form."""
    static = table_passages(ema_intake(tables.ema_medicines), "EMA").unionByName(table_passages(pmda_intake(tables.pmda_approvals), "PMDA"))
    static.select("polarity", "source", "passage_key", F.lit("").alias("place"), "drug_name",
                  F.coalesce(F.col("text") != "", F.lit(False)).alias("usable")).write.mode("ignore").parquet(f"{root}/table_passages")
    forms = tables.concept_synonyms.select("concept_type", normal_form("synonym").alias("name")).where("name <> ''").distinct()
    links = LK.link_names(forms, tables.concept_synonyms, tables.concept_equivalents).where(F.col("status") == LK.OK)
    links.select("concept_type", "name", "canonical_id", "canonical_label").write.mode("ignore").parquet(f"{root}/links")


def _support(changes: DataFrame, links: DataFrame, overrides: DataFrame) -> DataFrame:
    """Changed passages as linked mentions of pairs."""
    def side(kind: str) -> DataFrame:
        return links.where(F.col("concept_type") == kind).select(
            F.col("name").alias(f"{kind}_form"), F.col("canonical_id").alias(f"{kind}_id"), F.col("canonical_label").alias(f"{kind}_label"))
    rows = explode_pipe_list(changes).withColumns(
        {"disease_form": normal_form(clean_item("raw_item")), "drug_form": normal_form("drug_name")})
    rows = rows.join(side("disease"), "disease_form").join(side("drug"), "drug_form", "left")
    curated = override_winners(overrides, "EMA").withColumn("source", F.lit("EMA")).unionByName(
        override_winners(overrides, "PMDA").withColumn("source", F.lit("PMDA")))
    rows = rows.join(curated, ["source", "drug_name"], "left")
    return rows.select(
        F.when(F.col("o_hit"), F.col("o_curie")).otherwise(F.col("drug_id")).alias("drug_id"), "disease_id",
        (F.col("polarity") == INDICATION).alias("indication"), "source", "passage_key", "version", "added",
        source_rank("source").cast("int").alias("rank"), "item_no",
        F.when(F.col("o_hit"), F.col("o_label")).otherwise(F.col("drug_label")).alias("drug_label"), "disease_label").where("drug_id is not null")


def update_lists(spark: SparkSession, tables: Tables, label_source: str, reply_source: str, root: str,
                 label_glob: str | None = None, reply_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take in all labels and replies that have arrived, update the touched pairs, and return both lists.

    Progress, state and the lists lie below ``root``, so that a later call goes on from there. The
    other tables are read at the first call.
    """
    ship_code(spark)
    _write_static(tables, root)
    run_label_ingest(spark, label_source, f"{root}/labels", f"{root}/label_checkpoint", files_per_batch, label_glob)

    def stream(folder: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(f"{root}/{folder}")
    labels = stream("labels/labels", "path string, set_id string, version long, ingredients array<string>, indications_text string, "
                                     "contraindications_text string")
    replies = read_reply_stream(spark, reply_source, files_per_batch, reply_glob).where(
        (F.col("status") == "ok") & F.col("reply").isNotNull() & F.col("task").isin(*LIST_TASKS))
    polarity = F.when(F.col("task") == "indication_list", INDICATION).otherwise(CONTRAINDICATION)
    events = _label_passages(labels).unionByName(stream("table_passages", PASSAGE_ROWS)).unionByName(
        replies.select(polarity.alias("polarity"), "source", F.col("subject").alias("passage_key"),
                       F.unix_micros("requested_at").alias("asked"), "reply_id", "reply"), allowMissingColumns=True)
    with session_conf(spark, STATE_STORE):
        changes = events.groupBy(*PASSAGE).transformWithState(PassageAnswers(), CHANGES, "append", "none")
        support = _support(changes, spark.read.parquet(f"{root}/links"), tables.drug_overrides)
        support.writeStream.format("parquet").option("checkpointLocation", f"{root}/support_checkpoint").trigger(
            availableNow=True).start(f"{root}/support").awaitTermination()
        pairs = spark.readStream.schema(SUPPORT).parquet(f"{root}/support").groupBy(*PAIR, "indication").transformWithState(
            PairSupport(), PAIRS, "append", "none")

        def upsert(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{root}/pairs/batch_id={batch_id}")
        pairs.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/pair_checkpoint").trigger(
            availableNow=True).start().awaitTermination()
    return current_lists(spark, root)


def current_lists(spark: SparkSession, root: str) -> DataFrame:
    """Both lists as last written: per pair and sign its labels and the number of passages behind it."""
    rows = spark.read.schema(f"{PAIRS}, batch_id long").parquet(f"{root}/pairs")
    newest = rows.groupBy(*PAIR, "indication").agg(F.max_by(F.struct("drug_label", "disease_label", "passages"), "batch_id").alias("p"))
    return newest.where("p.passages > 0").select(*PAIR, "indication", "p.*")
