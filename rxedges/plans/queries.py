"""Named jobs: each takes a SparkSession and a data folder and returns a DataFrame.

These are the entry points a scheduler calls. Each builds a ``Pipeline`` over
the folder's tables (writing its stages to a fresh run folder) and returns the
job's result as a lazy DataFrame over written or derived tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.functions.text import numbered_candidates, strip_ws
from rxedges.operators import edges as E
from rxedges.operators import enrich as EN
from rxedges.operators import intake as I
from rxedges.operators import labels as LB
from rxedges.operators import linking as LK
from rxedges.operators import mentions as M
from rxedges.operators import ontology as O
from rxedges.operators import replies as R
from rxedges.operators import reports as RP
from rxedges.operators.sketches import heavy_hitters
from rxedges.plans.pipeline import Pipeline
from rxedges.session import PublishedTables, Workspace
from rxedges.sources import label_archives as LA
from rxedges.sources.delimited import read_tsv, write_tsv
from rxedges.sources.tables import Tables, arriving_files
from rxedges.streaming import enrichment as SE
from rxedges.streaming import labels as SL
from rxedges.streaming import lists as SLI
from rxedges.streaming import replies as SR


def _p(spark: SparkSession, data_dir: str) -> Pipeline:
    return Pipeline(spark, data_dir)


# ---- labels ------------------------------------------------------------------------------

def label_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive's label XML, or why it was quarantined; junk names skipped."""
    p = _p(spark, data_dir)
    parsed = LA.write_parsed(p.ws, p.tables.label_files, keep_xml=True, name="scanned_labels")
    p.ws.stage("label_quarantine", lambda: LA.quarantine(parsed))
    return LA.archive_scan(parsed)


def label_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readable label: ids, ingredient set and three section texts."""
    p = _p(spark, data_dir)
    p.label_quarantine
    return p.ws.stage("labels", lambda: p.labels)


def label_sections(spark: SparkSession, data_dir: str, codes=LA.DEFAULT_CODES) -> DataFrame:
    """Per readable label and section code: the matched section's fields."""
    p = _p(spark, data_dir)
    parsed = LA.write_parsed(p.ws, p.tables.label_files, codes=codes, name="parsed_sections")
    return LA.section_rows(parsed, codes).drop("plain_text")


def label_section_plaintext(spark: SparkSession, data_dir: str, codes=("34067-9", "34070-3")) -> DataFrame:
    """Older section-text rule: text nodes of the first text element joined with no separator."""
    p = _p(spark, data_dir)
    parsed = LA.write_parsed(p.ws, p.tables.label_files, codes=codes, name="parsed_plaintext")
    return LA.section_rows(parsed, codes).select("path", "code", "plain_text")


def label_code_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code value used in the label corpus: labels using it and occurrences."""
    return LA.code_inventory(_p(spark, data_dir).parsed_labels)


def label_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current label per set id (highest version), merged into the current-label table."""
    p = _p(spark, data_dir)
    rows = LB.with_modification_time(p.labels, p.tables.label_files)
    published = PublishedTables(spark, data_dir)
    current = published.replace(LB.merge_latest(published.latest("current_labels"), rows), "current_labels")
    return current.drop("modification_time")


def label_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per set id and version: paths, first seen, and whether indication text changed."""
    p = _p(spark, data_dir)
    return LB.version_history(p.labels, p.tables.label_files)


def label_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive folder: files, junk, bad archives, labels, labels without indications."""
    p = _p(spark, data_dir)
    return LB.corpus_profile(p.tables.label_files, p.parsed_labels, p.labels)


# ---- intake and passages ------------------------------------------------------------------

def ema_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indication passages of authorised human medicines from the EMA table."""
    return I.ema_intake(Tables(spark, data_dir).ema_medicines)


def ema_not_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older EMA intake: human medicines not refused, names upper-cased, missing text 'NA'."""
    return I.ema_not_refused(Tables(spark, data_dir).ema_medicines)


def pmda_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """PMDA approvals with an ingredient and indication text."""
    return I.pmda_intake(Tables(spark, data_dir).pmda_approvals)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake counts per regulator table."""
    t = Tables(spark, data_dir)
    return I.source_profile(t.ema_medicines, t.pmda_approvals)


def passage_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All indication and contraindication passages of the three regulators."""
    return _p(spark, data_dir).passages


# ---- model replies ------------------------------------------------------------------------

def current_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current successful reply per task, source and subject."""
    return R.current_replies(Tables(spark, data_dir).model_replies)


def failed_reply_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply-log row flagged when its reply is the extraction error marker; rejects written."""
    p = _p(spark, data_dir)
    flagged = R.quarantine_failed(p.tables.model_replies)
    p.ws.stage("reply_rejects", lambda: flagged.where(F.col("rejected")))
    return flagged


def reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and model: requests, outcomes, retries and redelivered rows."""
    return R.reply_health(Tables(spark, data_dir).model_replies)


def reply_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 95th and 99th percentile reply latency per task."""
    return R.reply_latency_quantiles(Tables(spark, data_dir).model_replies)


def pending_model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages and names that still need a model reply."""
    p = _p(spark, data_dir)
    return R.pending_requests(p.passages, p.tables.model_replies)


def explode_bracket_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed list replies split into upper-cased items."""
    return R.explode_bracket_list(R.current_replies(Tables(spark, data_dir).model_replies))


def indication_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's JSON context per drug-disease pair as key-value rows."""
    return R.indication_context(R.current_replies(Tables(spark, data_dir).model_replies))


def ingredient_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allergen and diagnostic-agent tags per FDA ingredient set."""
    p = _p(spark, data_dir)
    return R.ingredient_tags(p.passages, p.current_replies)


# ---- mentions and linking -----------------------------------------------------------------

def indication_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease mentions of the indication passages, one row per list item."""
    p = _p(spark, data_dir)
    return M.indication_mentions(p.passages, p.current_replies)


def contraindication_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease mentions of the FDA contraindication passages, one row per list item."""
    p = _p(spark, data_dir)
    return M.contraindication_mentions(p.passages, p.current_replies)


def link_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct disease and drug name linked to a canonical concept; rejects written."""
    return _p(spark, data_dir).links


def candidate_concepts(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Up to k ranked candidate concepts per distinct disease mention."""
    p = _p(spark, data_dir)
    names = p.indication_mentions.select(F.col("disease_name").alias("name")).distinct()
    return LK.candidate_concepts(names, p.tables.concept_synonyms, "disease", k)


def prefer_namespace(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Per drug name: its best RXCUI candidate, else its first candidate."""
    p = _p(spark, data_dir)
    names = p.passages.select(F.col("drug_name").alias("name")).distinct()
    return LK.prefer_namespace(LK.candidate_concepts(names, p.tables.concept_synonyms, "drug", k))


def failed_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that failed to link, re-linked with a prefix last word; the link table is written with these repairs."""
    p = _p(spark, data_dir)
    t = p.tables
    repairs = p.ws.write(LK.repair_failed_links(p.links, t.concept_synonyms, t.concept_equivalents), "link_repairs")
    p.ws.write(LK.patched_links(p.links, repairs), "patched_links")
    return repairs


def linking_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose synonyms map to more than one canonical concept."""
    p = _p(spark, data_dir)
    t = p.tables
    return LK.linking_ambiguity(p.names, p.links, t.concept_synonyms, t.concept_equivalents)


def offline_link_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links verified when name and hit label share enough words."""
    return LK.verify_links(_p(spark, data_dir).links)


def link_review_audit(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Per linked or unlinked name: whether its first hit was confirmed, the options otherwise, and the id chosen."""
    p = _p(spark, data_dir)
    confirmed = LK.verify_links(p.links).where("verified").select("concept_type", "name", "verified")
    names = p.links.select("concept_type", "name", "hit_id").join(confirmed, ["concept_type", "name"], "left")
    open_names = names.where(F.col("verified").isNull())
    options = reduce(DataFrame.unionByName, [
        LK.candidate_concepts(open_names.where(F.col("concept_type") == kind).select("name"),
                              p.tables.concept_synonyms, kind, k).withColumn("concept_type", F.lit(kind))
        for kind in ("disease", "drug")])
    listed = options.groupBy("concept_type", "name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "curie", "label", "score"))).alias("c"))
    first = "FIRST OPTION CORRECT"

    def joined(field: str) -> F.Column:
        return F.when(F.col("verified"), first).otherwise(F.coalesce(F.array_join(F.transform(
            "c", lambda x: F.coalesce(x[field], F.lit(""))), "|"), F.lit("")))
    best = F.get("c", F.lit(0))
    return names.join(listed, ["concept_type", "name"], "left").select(
        "concept_type", "name", "hit_id", F.coalesce("verified", F.lit(False)).alias("verified"),
        F.when(F.col("verified"), F.col("hit_id")).when(best["score"] >= 0.5, best["curie"]).otherwise("NONE")
        .alias("chosen_id"), joined("curie").alias("option_ids"), joined("label").alias("option_labels"))


def link_status_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each regulator's mentions whose drug and disease link, by reason of failure."""
    p = _p(spark, data_dir)
    columns = ["source", "polarity", "drug_name", "disease_name"]
    mentions = p.indication_mentions.withColumn("polarity", F.lit("indication")).select(*columns).unionByName(
        p.contraindication_mentions.withColumns({"polarity": F.lit("contraindication"), "source": F.lit("FDA")}).select(*columns))
    return RP.link_status_by_source(mentions, p.links)


def offline_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified disease links kept; others replaced by a good enough top candidate."""
    p = _p(spark, data_dir)
    names = p.indication_mentions.select(F.col("disease_name").alias("name")).distinct()
    cands = LK.candidate_concepts(names, p.tables.concept_synonyms, "disease", 30)
    return LK.rerank_links(LK.verify_links(p.links), cands, p.tables.concept_equivalents)


def unlinked_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that failed to link, with how often and where they occur."""
    p = _p(spark, data_dir)
    return LK.unlinked_mentions(p.links, p.indication_mentions, p.contraindication_mentions)


def resolve_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older two-sided link of every mention."""
    p = _p(spark, data_dir)
    return LK.resolve_pairs(p.indication_mentions, p.contraindication_mentions, p.links)


def override_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated drug names mapped more than once, and the mapping that wins."""
    return E.override_conflicts(Tables(spark, data_dir).drug_overrides)


# ---- lists -------------------------------------------------------------------------------

def indication_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked, de-duplicated drug-disease indications with a flag per regulator."""
    return _p(spark, data_dir).indication_list


def indication_list_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indication list with only the first regulator's flag set."""
    p = _p(spark, data_dir)
    return E.first_source_flags(p.surviving_indication_mentions, p.indication_texts)


def contraindication_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked, de-duplicated contraindications tagged for allergen and diagnostic agents."""
    return _p(spark, data_dir).contraindication_list


def combine_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indication pair: distinct names and texts in order of appearance."""
    p = _p(spark, data_dir)
    return E.combine_evidence(p.surviving_indication_mentions, p.indication_texts)


def rollup_edge_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indication pair: first labels and sorted distinct ingredient and disease strings."""
    return E.rollup_edge_names(_p(spark, data_dir).surviving_indication_mentions)


def outer_merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older merge: per-source lists full-outer-joined on all shared columns."""
    p = _p(spark, data_dir)
    return E.outer_merge_sources(p.surviving_indication_mentions, p.indication_texts)


def ground_truth_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indications and contraindications stacked with a flag for each."""
    p = _p(spark, data_dir)
    return E.ground_truth_union(p.indication_list, p.contraindication_list)


def signed_edge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signed drug-disease table, overwritten in place at its published path."""
    p = _p(spark, data_dir)
    return PublishedTables(spark, data_dir).replace(E.signed_edges(p.indication_list, p.contraindication_list), "signed_edges")


def renormalized_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indication list with refreshed ids and labels, written to a new path."""
    p = _p(spark, data_dir)
    return p.ws.write(E.renormalize(p.indication_list, p.tables.concept_equivalents), "indication_list_renormalized")


def ontology_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each linked disease label keeps every word of the disease name."""
    return RP.ontology_sufficiency(_p(spark, data_dir).indication_list)


# ---- hierarchy ---------------------------------------------------------------------------

def ontology_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disease subclass edges (repeats kept); the disease node table is written alongside."""
    p = _p(spark, data_dir)
    p.ws.stage("disease_nodes", lambda: O.filter_nodes(p.tables.disease_nodes))
    return O.filter_edges(p.tables.disease_edges)


def ontology_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent-child pairs with each parent's number of children."""
    return O.ontology_children(O.hierarchy(Tables(spark, data_dir).disease_edges))


def hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes with 100 or more children, which downfill never expands."""
    t = Tables(spark, data_dir)
    return O.hub_nodes(O.hierarchy(t.disease_edges), t.disease_nodes)


def dangling_ontology_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge ends missing from the node table."""
    t = Tables(spark, data_dir)
    return O.dangling_edges(O.hierarchy(t.disease_edges), t.disease_nodes)


def descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """All subclasses of each target disease, with the least depth."""
    p = _p(spark, data_dir)
    return O.descendants(p.target_disease_ids, p.below)


def drugs_for_disease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target disease: drugs indicated for it or any subclass."""
    p = _p(spark, data_dir)
    return O.drugs_for_disease(p.target_disease_ids, p.below, p.indication_list)


def ontology_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that are their own ancestors, with the shortest cycle."""
    return O.ontology_cycles(_p(spark, data_dir).hierarchy)


def ontology_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least depth of every node below the ontology root."""
    return O.ontology_depth(_p(spark, data_dir).below)


def downfilled_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indications copied down the hierarchy, copies marked inferred; written."""
    return _p(spark, data_dir).downfilled_indications


def downfilled_contraindications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contraindications copied down the hierarchy, copies marked inferred; written."""
    return _p(spark, data_dir).downfilled_contraindications


def downfill_with_path(spark: SparkSession, data_dir: str, max_seed_children: int = 2,
                       max_children: int = 2) -> DataFrame:
    """Older downfill: one row per path, with the ancestor label chain."""
    p = _p(spark, data_dir)
    return O.downfill_with_path(p.indication_list, p.hierarchy, p.disease_nodes, max_seed_children, max_children)


# ---- reports -----------------------------------------------------------------------------

def _lists(p: Pipeline) -> dict[str, DataFrame]:
    return {
        "indications": p.indication_list,
        "contraindications": p.contraindication_list,
        "indications_downfilled": p.downfilled_indications,
        "contraindications_downfilled": p.downfilled_contraindications,
    }


def edge_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct drugs, diseases and pairs per list and reference graph."""
    p = _p(spark, data_dir)
    return RP.edge_cardinalities(_lists(p), p.tables.reference_pairs)


def approx_edge_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts per list, for monitoring very large lists."""
    p = _p(spark, data_dir)
    return RP.edge_cardinalities(_lists(p), p.tables.reference_pairs, approx=True)


def polarity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indication and contraindication totals before and after downfill."""
    p = _p(spark, data_dir)
    return RP.polarity_counts({"indication": p.downfilled_indications,
                               "contraindication": p.downfilled_contraindications})


def novel_edges(spark: SparkSession, data_dir: str, kg: str = "kg_a") -> DataFrame:
    """Indication pairs another knowledge graph lacks."""
    p = _p(spark, data_dir)
    return RP.novel_edges(p.indication_list, p.tables.reference_pairs, kg)


def uncovered_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target diseases no indication reaches, even after downfill."""
    p = _p(spark, data_dir)
    return RP.uncovered_diseases(p.tables.target_entities, p.downfilled_indications)


def flag_in_disease_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each downfilled indication flagged by whether its disease is a target."""
    p = _p(spark, data_dir)
    return RP.flag_in_disease_list(p.downfilled_indications, p.tables.target_entities)


def drug_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our drugs against the target drug list, by label."""
    p = _p(spark, data_dir)
    return RP.drug_list_overlap(p.indication_list, p.contraindication_list, p.tables.target_entities)


def three_way_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven Venn regions of two reference graphs and our indications, for drugs and pairs."""
    p = _p(spark, data_dir)
    return RP.three_way_overlap(p.tables.reference_pairs, p.indication_list)


def regulator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indication pairs per combination of regulator flags."""
    return RP.regulator_agreement(_p(spark, data_dir).indication_list)


def indication_contraindication_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs listed both as indication and contraindication."""
    p = _p(spark, data_dir)
    return RP.conflicts(p.downfilled_indications, p.downfilled_contraindications)


def drug_indication_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug: asserted and inferred indications and supporting regulators."""
    return RP.drug_indication_profile(_p(spark, data_dir).downfilled_indications)


def disease_drug_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per disease: drugs indicated directly and after downfill."""
    return RP.disease_drug_counts(_p(spark, data_dir).downfilled_indications)


def reference_coverage_by_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference graph: its canonical pairs, how many we have, and ours it lacks."""
    p = _p(spark, data_dir)
    return RP.reference_coverage_by_kg(p.tables.reference_pairs, p.tables.concept_equivalents, p.indication_list)


def mention_frequency_topk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent cleaned disease mentions."""
    return RP.mention_frequency_topk(_p(spark, data_dir).indication_mentions, k)


def approx_mention_heavy_hitters(spark: SparkSession, data_dir: str, min_share: float = 0.005,
                                 error: float = 0.001) -> DataFrame:
    """Disease mentions with at least a half-percent share, in one bounded-memory pass."""
    return heavy_hitters(_p(spark, data_dir).indication_mentions, "disease_name", min_share, error)


def trial_slice(spark: SparkSession, data_dir: str, offset: int = 0, n: int = 1000) -> DataFrame:
    """Rows offset+1 to offset+n of the indication list in key order."""
    return RP.trial_slice(_p(spark, data_dir).indication_list, offset, n)


def evaluation_sample(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Exactly n random indication rows for manual review; written."""
    p = _p(spark, data_dir)
    return p.ws.write(RP.evaluation_sample(p.indication_list, n), "evaluation_sample")


def stage_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing or failing each stage of the indication and contraindication jobs."""
    p = _p(spark, data_dir)
    return RP.stage_yield(p.tables.label_files, p.parsed_labels, p.labels, p.passages, p.current_replies, p.links)


def tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The downfilled indication list written as tab-separated text with a header."""
    p = _p(spark, data_dir)
    path = p.ws.path("indications_downfilled_tsv")
    return read_tsv(spark, path, write_tsv(p.downfilled_indications, path).columns)


def publish_and_assess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write downfilled lists, signed export, reports and sample; return headline counts."""
    p = _p(spark, data_dir)
    ind, con = p.downfilled_indications, p.downfilled_contraindications
    signed = PublishedTables(spark, data_dir).replace(E.signed_edges(p.indication_list, p.contraindication_list), "signed_edges")
    uncovered = p.ws.write(RP.uncovered_diseases(p.tables.target_entities, ind), "uncovered_diseases")
    novel = p.ws.write(RP.novel_edges(p.indication_list, p.tables.reference_pairs), "novel_edges")
    overlap = p.ws.write(RP.drug_list_overlap(p.indication_list, p.contraindication_list,
                                              p.tables.target_entities), "drug_list_overlap")
    p.ws.write(RP.three_way_overlap(p.tables.reference_pairs, p.indication_list), "three_way_overlap")
    # Last, since a list of fewer than 100 pairs fails here: all other tables are written by then.
    p.ws.write(RP.evaluation_sample(p.indication_list, 100), "evaluation_sample")
    return RP.headline_counts(ind, con, signed, uncovered, novel, overlap)



# ---- streams -----------------------------------------------------------------------------

def label_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label archives ingested as a stream until caught up; a later run goes on where this one ends."""
    ws = PublishedTables(spark, data_dir)
    out = ws.path("label_stream")
    SL.run_label_ingest(spark, arriving_files(data_dir, "label_files"), out, ws.path("label_stream_checkpoint"))
    return SL.label_table(spark, out)


def label_arrivals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-day counts of label archives and bytes, late files included; resumes after a stop."""
    ws = PublishedTables(spark, data_dir)
    out = ws.path("label_arrivals")
    SL.run_daily_arrivals(spark, arriving_files(data_dir, "label_files"), out, ws.path("label_arrivals_checkpoint"))
    return SL.arrivals_table(spark, out)


def reply_stream_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-reply table maintained from the reply log read as a stream; resumes after a stop."""
    ws = PublishedTables(spark, data_dir)
    out = ws.path("current_reply_stream")
    SR.run_reply_stream(spark, arriving_files(data_dir, "model_replies"), out, ws.path("current_reply_stream_checkpoint"))
    return SR.current_reply_table(spark, out)


def list_upkeep_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both lists maintained from labels and replies read as streams, pair by pair; resumes after a stop."""
    root = PublishedTables(spark, data_dir).path("list_upkeep")
    return SLI.update_lists(spark, Tables(spark, data_dir), arriving_files(data_dir, "label_files"), arriving_files(data_dir, "model_replies"), root)


def enrichment_stream(spark: SparkSession, data_dir: str, backend=None, attempts: int = 5, wait: float = 0.5) -> DataFrame:
    """Disease lists asked for every passage as it arrives, failures again after a wait; resumes after a stop.

    By default the reply log is played back. A live model takes a longer ``wait`` (seconds before the
    second attempt, doubled each time).
    """
    root = PublishedTables(spark, data_dir).path("enrichment_stream")
    p = _p(spark, data_dir)
    task = F.when(F.col("polarity") == I.INDICATION, "indication_list").otherwise("contraindication_list")
    SE.add_passages(p.passages.select(task.alias("task"), "source", F.col("passage_key").alias("subject"), "drug_name", "text"), root)
    return SE.run_until_finished(spark, root, backend or EN.ReplayBackend(p.tables.model_replies), attempts, wait, every="1 second")


# ---- model-backed enrichment ---------------------------------------------------------------

OFFLINE_MODEL = "offline-rules"


def _pending_inputs(p: Pipeline, tasks: tuple[str, ...]) -> DataFrame:
    """Pending requests of the given tasks with their input text (passage text or drug name)."""
    pending = R.pending_requests(p.passages, p.tables.model_replies).where(F.col("task").isin(*tasks))
    texts = p.passages.select(
        F.when(F.col("polarity") == I.INDICATION, "indication_list").otherwise("contraindication_list").alias("task"),
        "source", F.col("passage_key").alias("subject"), "text")
    rows = pending.join(texts, ["task", "source", "subject"], "left")
    return rows.withColumn("input_text", F.when(F.col("task").isin(*R.TAG_TASKS), F.col("drug_name"))
                           .otherwise(F.col("text")))


def model_requests(spark: SparkSession, data_dir: str, model: str = OFFLINE_MODEL,
                   instructions: dict[str, str] | None = None) -> DataFrame:
    """One rendered request per pending passage or name, with a stable request key."""
    p = _p(spark, data_dir)
    rows = _pending_inputs(p, tuple(R.LIST_TASKS) + R.TAG_TASKS)
    req = EN.render_requests(rows, F.col("task"), "input_text", model, instructions)
    return req.select("task", "source", "subject", "model", "request_text", "request_key")


REPLY_STORE_CONF = "spark.rxedges.reply.store"


def _store(p: Pipeline) -> str:
    """The reply store: a shared path from the session conf, so reruns skip answered requests."""
    return p.spark.conf.get(REPLY_STORE_CONF, None) or p.ws.path("model_reply_store")


def _backend(p: Pipeline, backend):
    return backend if backend is not None else EN.OfflineBackend(p.tables.concept_synonyms)


def model_list_extraction(spark: SparkSession, data_dir: str, backend=None, model: str = OFFLINE_MODEL) -> DataFrame:
    """Disease lists for every pending passage from the text model; successful replies stored once."""
    p = _p(spark, data_dir)
    req = EN.render_requests(_pending_inputs(p, tuple(R.LIST_TASKS)), F.col("task"), "input_text", model)
    out = EN.enrich(req, _store(p), _backend(p, backend))
    return out.select("task", "source", "subject", "drug_name", "request_key", "reply")


def _choice_requests(names: DataFrame, synonyms: DataFrame, model: str, k: int) -> DataFrame:
    """One request per (concept_type, name) to choose among its k best candidates, which stay listed as ``c``."""
    cands = reduce(DataFrame.unionByName, [
        LK.candidate_concepts(names.where(F.col("concept_type") == kind).select("name"), synonyms, kind, k)
        .withColumn("concept_type", F.lit(kind)) for kind in ("disease", "drug")])
    listed = cands.groupBy("concept_type", "name").agg(
        F.array_sort(F.collect_list(F.struct("rank", "curie", "label", "score"))).alias("c"))
    rows = names.join(listed, ["concept_type", "name"], "left").withColumn(
        "input_text", F.concat_ws("\n", "name", numbered_candidates("c")))
    return EN.render_requests(rows, "rerank", "input_text", model)


def _chosen() -> F.Column:
    """The reply's id if it is one of the candidates ``c``, else null."""
    choice = strip_ws("reply")
    return F.when(F.exists(F.coalesce("c", F.array()), lambda x: x["curie"] == choice), choice)


def review_links(p: Pipeline, names: DataFrame, backend, model: str, store: str, k: int = 30) -> DataFrame:
    """The link table after the model's review of ``names``, rows of the link table; written as ``reviewed_links``.

    The model confirms a name's first hit, or chooses among its k best candidates. Names for
    which it does neither, and names not under review, count as unlinked.
    """
    hits = names.where(F.col("hit_id").isNotNull())
    asked = EN.render_requests(hits, "link_verification", F.concat_ws("\t", "name", "hit_label"), model)
    confirmed = p.ws.write(EN.enrich(asked, store, backend).where(R.parse_tag("reply")).select(
        "concept_type", "name", F.col("hit_id").alias("chosen_id")), "confirmed_links")
    doubtful = p.ws.write(names.select("concept_type", "name").join(confirmed, ["concept_type", "name"], "left_anti"), "doubtful_names")
    requests = p.ws.write(_choice_requests(doubtful, p.tables.concept_synonyms, model, k), "choice_requests")
    chosen = EN.enrich(requests, store, backend).select("concept_type", "name", _chosen().alias("chosen_id"))
    kept = confirmed.unionByName(chosen.where(F.col("chosen_id").isNotNull()))
    return p.ws.write(LK.reviewed_links(p.links, kept, p.tables.concept_synonyms, p.tables.concept_equivalents), "reviewed_links")


def enrichment_round(spark: SparkSession, data_dir: str, backend=None, model: str = "offline-confirming") -> DataFrame:
    """Send every pending passage to the model, store its replies, and rebuild both lists with them.

    The model also reviews each name's first hit, and chooses among 30 candidates where it doesn't
    confirm it. Replies are stored for later runs, which send only what is still unanswered. Returns the pairs of both lists, with
    ``added`` for those that the reply log alone doesn't give.
    """
    before = _p(spark, data_dir)
    store = spark.conf.get(REPLY_STORE_CONF, None) or PublishedTables(spark, data_dir).path("model_reply_store")
    # The stand-in confirms every first hit, since any similarity will do.
    backend = backend or EN.OfflineBackend(before.tables.concept_synonyms, threshold=0.0)
    requests = EN.render_requests(_pending_inputs(before, tuple(R.LIST_TASKS)), F.col("task"), "input_text", model)
    answered = EN.enrich(requests, store, backend).where(F.col("reply").isNotNull())

    after = _p(spark, data_dir)
    after.passages = before.passages
    # Pending passages have no current reply in the log, so each still has one.
    after.current_replies = after.ws.write(before.current_replies.unionByName(answered.select(
        *R.REPLY_KEY, "drug_name", "reply", "model", F.col("stored_at").alias("requested_at"),
        F.lit(None).cast("long").alias("reply_id"))), "current_replies")
    after.links = review_links(after, after.links.where(F.col("hit_id").isNotNull()), backend, model, store)

    def pairs(p: Pipeline, indication: bool) -> DataFrame:
        rows = p.indication_list if indication else p.contraindication_list
        return rows.select("drug_id", "disease_id", F.lit(indication).alias("indication"), "drug_label", "disease_label")

    key = ["drug_id", "disease_id", "indication"]
    known = pairs(before, True).unionByName(pairs(before, False)).select(*key, F.lit(False).alias("added"))
    return pairs(after, True).unionByName(pairs(after, False)).join(known, key, "left").select(
        *key, "drug_label", "disease_label", F.coalesce("added", F.lit(True)).alias("added"))


def model_entity_tags(spark: SparkSession, data_dir: str, backend=None, model: str = OFFLINE_MODEL) -> DataFrame:
    """Allergen and diagnostic-agent verdicts for every pending ingredient set."""
    p = _p(spark, data_dir)
    req = EN.render_requests(_pending_inputs(p, R.TAG_TASKS), F.col("task"), "input_text", model)
    out = EN.enrich(req, _store(p), _backend(p, backend))
    return out.select("task", "subject", "request_key", "reply", R.parse_tag("reply").alias("verdict"))


def model_context_extraction(spark: SparkSession, data_dir: str, backend=None,
                             model: str = OFFLINE_MODEL) -> DataFrame:
    """Hyper-relational JSON context per FDA indication passage lacking a current context reply."""
    p = _p(spark, data_dir)
    fda = p.passages.where((F.col("source") == "FDA") & (F.col("polarity") == I.INDICATION)).select(
        "source", F.col("passage_key").alias("subject"), "drug_name", "text")
    done = p.current_replies.where(F.col("task") == "indication_context").select("source", "subject")
    rows = fda.join(done, ["source", "subject"], "left_anti")
    req = EN.render_requests(rows, "indication_context", "text", model)
    out = EN.enrich(req, _store(p), _backend(p, backend))
    return R.indication_context(out.select("task", "subject", "reply"))


def _verification(p: Pipeline, backend, model: str) -> DataFrame:
    ok = p.links.where(F.col("status") == LK.OK)
    req = EN.render_requests(ok, "link_verification", F.concat_ws("\t", "name", "hit_label"), model)
    out = EN.enrich(req, _store(p), _backend(p, backend))
    return out.select("concept_type", "name", "hit_id", "hit_label", "canonical_id", "canonical_label",
                      "reply", F.coalesce(R.parse_tag("reply"), F.lit(False)).alias("verified"))


def model_link_verification(spark: SparkSession, data_dir: str, backend=None,
                            model: str = OFFLINE_MODEL) -> DataFrame:
    """Whether each mention and its first-hit label name the same concept, per the model."""
    return _verification(_p(spark, data_dir), backend, model)


def model_rerank_links(spark: SparkSession, data_dir: str, backend=None, model: str = OFFLINE_MODEL,
                       audit: bool = False, k: int = 30) -> DataFrame:
    """Verified links, and the others as re-chosen by the model among k candidates.

    Links for which the model answers NONE or an id that is no candidate are dropped.

    With ``audit`` every link is kept with its candidate ids and labels and the choice made.
    """
    p = _p(spark, data_dir)
    verified = _verification(p, backend, model)
    t = p.tables
    unverified = verified.where(~F.col("verified"))
    requests = p.ws.write(_choice_requests(unverified.drop("reply"), t.concept_synonyms, model, k), "choice_requests")
    out = EN.enrich(requests, _store(p), _backend(p, backend))
    chosen = p.ws.write(out.select("concept_type", "name", "hit_id", "c", _chosen().alias("chosen_id"), "reply"), "rechosen_links")
    eq = t.concept_equivalents.select(F.col("curie").alias("chosen_id"), "canonical_id", "canonical_label")
    result = chosen.join(eq, "chosen_id", "left")
    if not audit:
        links = ["concept_type", "name", "hit_id", "chosen_id", "canonical_id", "canonical_label"]
        kept = verified.where(F.col("verified")).withColumn("chosen_id", F.col("hit_id"))
        return kept.select(*links).unionByName(result.where(F.col("chosen_id").isNotNull()).select(*links))
    first_ok = verified.where(F.col("verified")).select(
        "concept_type", "name", "hit_id", F.col("hit_id").alias("chosen_id"), "canonical_id", "canonical_label",
        F.lit(None).cast("string").alias("candidate_ids"), F.lit(None).cast("string").alias("candidate_labels"),
        F.lit("first option correct").alias("choice"))
    reranked = result.select(
        "concept_type", "name", "hit_id", "chosen_id", "canonical_id", "canonical_label",
        F.array_join(F.transform("c", lambda x: x["curie"]), "|").alias("candidate_ids"),
        F.array_join(F.transform("c", lambda x: F.coalesce(x["label"], F.lit(""))), "|").alias("candidate_labels"),
        F.when(F.col("chosen_id").isNotNull(), "reranked").otherwise("dropped").alias("choice"))
    return first_ok.unionByName(reranked)


def model_propose_ids(spark: SparkSession, data_dir: str, backend=None, model: str = OFFLINE_MODEL) -> DataFrame:
    """The model confirms or proposes an ontology id per linked disease name; checked against the nodes."""
    p = _p(spark, data_dir)
    linked = p.links.where((F.col("status") == LK.OK) & (F.col("concept_type") == "disease"))
    req = EN.render_requests(linked, "propose_id", F.concat_ws("\t", "name", "canonical_id"), model)
    out = EN.enrich(req, _store(p), _backend(p, backend))
    ids = p.disease_nodes.select(F.col("id").alias("proposed_id"), F.lit(True).alias("known"))
    proposed = out.select("name", F.col("canonical_id").alias("linked_id"),
                          strip_ws("reply").alias("proposed_id")).join(ids, "proposed_id", "left")
    return proposed.select("name", "linked_id", "proposed_id",
                           (F.col("proposed_id") == F.col("linked_id")).alias("confirmed"),
                           F.coalesce("known", F.lit(False)).alias("in_ontology"))


def model_sufficiency(spark: SparkSession, data_dir: str, backend=None, model: str = OFFLINE_MODEL) -> DataFrame:
    """Whether each indication's canonical disease label keeps every critical detail of the mention."""
    p = _p(spark, data_dir)
    rows = p.indication_list.where(F.col("disease_label").isNotNull())
    req = EN.render_requests(rows, "sufficiency", F.concat_ws("\t", "disease_name", "disease_label"), model)
    out = EN.enrich(req, _store(p), _backend(p, backend))
    return out.select("drug_id", "disease_id", "disease_name", "disease_label", "reply",
                      R.parse_tag("reply").alias("sufficient"))


def legacy_ground_truth_merge(spark: SparkSession, data_dir: str, max_seed_children: int = 2,
                              max_children: int = 2) -> DataFrame:
    """Earlier end-to-end merge: per-source lists outer-joined, rolled up by names, downfilled with paths.

    Asserted rows carry each source's text and the rolled-up ingredient and disease names; each
    path found by the older downfill adds a row for the reached disease with its label chain.
    The result is written as one ground-truth table.
    """
    p = _p(spark, data_dir)
    linked = p.surviving_indication_mentions
    merged = E.outer_merge_sources(linked, p.indication_texts)
    names = E.rollup_edge_names(linked).select("drug_id", "disease_id", "ingredient_names", "disease_names")
    asserted = merged.join(names, ["drug_id", "disease_id"], "left").withColumn(
        "path_labels", F.lit(None).cast("string")).withColumn("downfilled", F.lit(False))
    paths = O.downfill_with_path(merged.select("drug_id", "disease_id").distinct(), p.hierarchy, p.disease_nodes,
                                 max_seed_children, max_children)
    drug_labels = merged.groupBy("drug_id").agg(F.min("drug_label").alias("drug_label"))
    inferred = paths.join(drug_labels, "drug_id", "left").select(
        "drug_id", "drug_label", F.col("reached_id").alias("disease_id"), F.col("reached_label").alias("disease_label"),
        F.lit(None).cast("string").alias("ema_text"), F.lit(None).cast("string").alias("pmda_text"),
        F.lit(None).cast("string").alias("fda_text"), F.lit(None).cast("array<string>").alias("ingredient_names"),
        F.lit(None).cast("array<string>").alias("disease_names"), "path_labels", F.lit(True).alias("downfilled"))
    return p.ws.write(asserted.unionByName(inferred), "ground_truth_legacy")


# ---- further monitoring jobs --------------------------------------------------------------

def passage_reply_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per regulator and list task: passages, replied, pending, and the models that replied."""
    p = _p(spark, data_dir)
    return R.reply_coverage(p.passages, p.current_replies)


def ingredient_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label versions whose active-ingredient set changed from the previous version."""
    return LB.ingredient_drift(_p(spark, data_dir).labels)


def label_section_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per section code: labels with it, empty ones, and its length in tokens."""
    p = _p(spark, data_dir)
    return LB.section_lengths(LA.section_rows(p.parsed_labels))
