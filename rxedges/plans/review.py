"""Jobs that explain the lists and compare them over time. Each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.functions.text import pair_key
from rxedges.operators import enrich as EN
from rxedges.operators import evidence as EV
from rxedges.operators import families as FM
from rxedges.operators import labels as LB
from rxedges.operators import replies as R
from rxedges.operators import reports as RP
from rxedges.operators.completion import complete_names
from rxedges.operators.edges import PAIR, is_linked, with_overrides
from rxedges.operators.intake import CONTRAINDICATION, INDICATION
from rxedges.operators.linking import link_names, link_side
from rxedges.operators.reports import canonical_reference_pairs
from rxedges.operators.sketches import set_overlaps, set_summaries
from rxedges.plans.pipeline import Pipeline
from rxedges.plans.queries import OFFLINE_MODEL, REPLY_STORE_CONF, review_links
from rxedges.session import PublishedTables
from rxedges.sources.label_archives import write_full_text
from rxedges.sources.tables import TablesBefore


def first_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicated pair: the earliest date in each regulator's documents, and how far these lie apart."""
    p = Pipeline(spark, data_dir)
    dates = EV.passage_dates(p.labels, p.tables.ema_medicines, p.tables.pmda_approvals)
    return EV.first_approvals(p.surviving_indication_mentions, dates)


def pair_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed pair and passage: the paragraphs or lines that name the disease, or a row that none does."""
    p = Pipeline(spark, data_dir)
    p.keep_pieces = True
    mentions = EV.signed_mentions(p.surviving_indication_mentions, p.linked_contraindication_mentions.where(is_linked()))
    supported = p.ws.write(EV.supporting_pieces(mentions, EV.passage_pieces(p.parsed_labels, p.passages)), "supporting_pieces")
    return EV.with_unsupported(mentions, supported)


def _passages_without_context(p: Pipeline) -> DataFrame:
    """The list's passages that have no context reply yet."""
    replied = p.current_replies.where(F.col("task") == "indication_context").select("source", F.col("subject").alias("passage_key"))
    return p.passages.where(F.col("polarity") == INDICATION).join(
        p.surviving_indication_mentions, EV.PASSAGE, "left_semi").join(replied, EV.PASSAGE, "left_anti")


def _list_context(p: Pipeline, contexts: DataFrame) -> DataFrame:
    names = contexts.select(F.lit("disease").alias("concept_type"), F.col("disease").alias("name")).distinct()
    links = link_names(names, p.tables.concept_synonyms, p.tables.concept_equivalents)
    return EV.list_context(p.indication_list, p.surviving_indication_mentions, contexts, links)


def indication_list_context(spark: SparkSession, data_dir: str, model: str = OFFLINE_MODEL) -> DataFrame:
    """The model's context for every indicated pair of all regulators.

    Requests for those of the list's passages that have no context reply yet are written as ``context_requests``.
    """
    p = Pipeline(spark, data_dir)
    p.ws.write(EN.render_requests(_passages_without_context(p), "indication_context", "text", model), "context_requests")
    return _list_context(p, p.ws.write(R.stated_contexts(p.current_replies), "stated_contexts"))


def context_round(spark: SparkSession, data_dir: str, backend=None, model: str = "offline-patient-groups") -> DataFrame:
    """Ask the model for the context of the list's passages that have none, store its replies, and attach them.

    Later runs send only what is still unanswered. ``added`` marks context that the reply log alone doesn't give.
    """
    p = Pipeline(spark, data_dir)
    store = spark.conf.get(REPLY_STORE_CONF, None) or PublishedTables(spark, data_dir).path("context_reply_store")
    asked = EN.context_input(p.surviving_indication_mentions, _passages_without_context(p))
    requests = p.ws.write(EN.render_requests(asked, "indication_context", "input_text", model), "context_requests")
    answered = EN.enrich(requests, store, backend or EN.PatientGroupBackend()).select(
        "task", "source", F.col("passage_key").alias("subject"), "reply")
    logged = p.ws.write(R.stated_contexts(p.current_replies), "logged_contexts")
    contexts = p.ws.write(logged.unionByName(R.stated_contexts(answered)), "stated_contexts")
    key = [*PAIR, "context_key", "context_value"]
    known = _list_context(p, logged).select(*key, F.lit(False).alias("added"))
    return _list_context(p, contexts).join(known, key, "left").withColumn(
        "added", F.coalesce("added", F.col("context_key").isNotNull())).select(*key, "passages", "added")


def passage_families(spark: SparkSession, data_dir: str, similarity: float = 0.9) -> DataFrame:
    """Passages grouped with their near copies, and how many different answers each group has."""
    p = Pipeline(spark, data_dir)
    keys = [*FM.PASSAGE, "disease_name"]
    mentions = p.indication_mentions.withColumn("polarity", F.lit(INDICATION)).select(*keys).unionByName(
        p.contraindication_mentions.withColumns({"polarity": F.lit(CONTRAINDICATION), "source": F.lit("FDA")}).select(*keys))
    answers = FM.reply_answers(p.current_replies, mentions, p.links.where(F.col("concept_type") == "disease"))
    return FM.passage_families(p.passages, answers, p.ws, similarity)


def _signed_lists(p: Pipeline) -> DataFrame:
    columns = [*PAIR, "indication", "drug_label", "disease_label"]
    return p.indication_list.withColumn("indication", F.lit(True)).select(*columns).unionByName(
        p.contraindication_list.withColumn("indication", F.lit(False)).select(*columns))


def release_diff(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00+00:00") -> DataFrame:
    """Signed pairs added or dropped since the release that the labels and replies before ``cutoff`` gave."""
    new = _signed_lists(Pipeline(spark, data_dir))
    old = _signed_lists(Pipeline(spark, data_dir, tables=TablesBefore(spark, data_dir, cutoff)))
    key = [*PAIR, "indication"]
    added = new.join(old, key, "left_anti").withColumn("change", F.lit("added"))
    dropped = old.join(new, key, "left_anti").withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped).select(*key, "change", "drug_label", "disease_label")


def name_completion(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Up to k concepts for every disease and drug name, read as if its last word were still being typed."""
    p = Pipeline(spark, data_dir)
    return complete_names(p.names, p.tables.concept_synonyms, k)


def reviewed_lists(spark: SparkSession, data_dir: str, backend=None, model: str = "offline-review") -> DataFrame:
    """The pairs of both lists as built from reviewed links, and which of them the review added.

    Every name is reviewed: a doubtful or missing first hit is replaced by the model's choice among 30
    candidates. Names that thereby lose their link are written as ``names_dropped_in_review``.
    """
    before = Pipeline(spark, data_dir)
    store = spark.conf.get(REPLY_STORE_CONF, None) or PublishedTables(spark, data_dir).path("link_review_store")
    after = Pipeline(spark, data_dir)
    for shared in ("passages", "current_replies", "indication_mentions", "contraindication_mentions"):
        setattr(after, shared, getattr(before, shared))
    after.links = review_links(before, before.links, backend or EN.OfflineBackend(before.tables.concept_synonyms, by_label=True),
                               model, store)
    lost = after.links.where(F.col("hit_id").isNull()).select("concept_type", "name")
    after.ws.write(before.links.where(F.col("hit_id").isNotNull()).join(lost, ["concept_type", "name"], "left_semi"),
                   "names_dropped_in_review")

    mentions = EV.signed_mentions(after.surviving_indication_mentions, after.linked_contraindication_mentions.where(is_linked()))
    key = [*PAIR, "indication"]
    counts = mentions.groupBy(*key).agg(F.count("*").alias("mentions"))
    known = _signed_lists(before).select(*key, F.lit(False).alias("added"))
    return _signed_lists(after).join(counts, key).join(known, key, "left").select(
        *key, "drug_label", "disease_label", "mentions", F.coalesce("added", F.lit(True)).alias("added"))


def approx_graph_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated shared pairs of every two lists or knowledge graphs, from one stored summary each."""
    p = Pipeline(spark, data_dir)
    others = canonical_reference_pairs(p.tables.reference_pairs, p.tables.concept_equivalents)
    lists = others.select(F.col("kg").alias("name"), pair_key("drug_id", "disease_id").alias("item"))
    for name, rows in (("indications", p.indication_list), ("contraindications", p.contraindication_list)):
        # The row without an item lets an empty list count too.
        items = rows.select(pair_key("drug_id", "disease_id").alias("item")).unionByName(spark.range(1).select(F.lit(None).cast("string").alias("item")))
        lists = lists.unionByName(items.withColumn("name", F.lit(name)))
    return set_overlaps(PublishedTables(spark, data_dir).replace(set_summaries(lists), "pair_summaries"))


def evaluation_draws(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 17) -> DataFrame:
    """Exactly n indication rows drawn with replacement, for bootstrap estimates; written."""
    p = Pipeline(spark, data_dir)
    return p.ws.write(RP.evaluation_draws(p.indication_list, n, seed), "evaluation_draws")


def reply_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and value types in the model's JSON replies, per model, so that a changed shape shows."""
    p = Pipeline(spark, data_dir)
    return R.reply_fields(p.current_replies, p.ws)


def label_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every section of every readable label as plain text in document order, for search and further mining."""
    p = Pipeline(spark, data_dir)
    return write_full_text(p.ws, p.tables.label_files)


def label_disease_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The diseases that each label revision adds to or drops from its indications and contraindications."""
    p = Pipeline(spark, data_dir)
    version = {"set_id": F.regexp_extract("passage_key", r"(?s)^(.*):(-?\d+)$", 1),
               "version": F.substring_index("passage_key", ":", -1).cast("long")}
    key = ["set_id", "indication", "version"]
    passages = p.passages.where("source = 'FDA'").select(
        "source", F.col("passage_key").alias("subject"), "passage_key", (F.col("polarity") == INDICATION).alias("indication"))
    passages = passages.withColumn("task", F.when(F.col("indication"), "indication_list").otherwise("contraindication_list"))
    replied = passages.join(p.current_replies, R.REPLY_KEY, "left_semi").withColumns(version).select(*key)
    mentions = p.indication_mentions.where("source = 'FDA'").select("passage_key", "disease_name", F.lit(True).alias("indication")).unionByName(
        p.contraindication_mentions.select("passage_key", "disease_name", F.lit(False).alias("indication")))
    ids = link_side(p.links, "disease", "disease").where("disease_id is not null")
    diseases = mentions.join(ids, "disease_name").withColumns(version).select(*key, "disease_id").distinct()
    return LB.disease_changes(replied, diseases)


def reference_pairs_by_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other knowledge graphs' pairs against our indications, matched also by broader and narrower diseases."""
    p = Pipeline(spark, data_dir)
    references = p.ws.write(canonical_reference_pairs(p.tables.reference_pairs, p.tables.concept_equivalents), "reference_pairs")
    return RP.related_reference_pairs(references, p.indication_list, p.below)


def drugs_without_eu_authorisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed drugs whose European medicines are all withdrawn, suspended or refused."""
    p = Pipeline(spark, data_dir)
    human = p.tables.ema_medicines.where("category = 'Human'").withColumnRenamed("inn_common_name", "drug_name")
    names = human.select(F.lit("drug").alias("concept_type"), F.col("drug_name").alias("name")).where("name is not null").distinct()
    links = link_names(names, p.tables.concept_synonyms, p.tables.concept_equivalents)
    medicines = with_overrides(human.join(link_side(links, "drug", "drug"), "drug_name", "left"), p.tables.drug_overrides, "EMA")
    return RP.without_authorisation(medicines, p.indication_list)
