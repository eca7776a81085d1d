"""The end-to-end jobs as one lazily built plan with written stages.

``Pipeline`` wires the operators into the jobs a data team runs:

* labels -> passages -> model replies -> mentions -> links -> lists
* lists -> downfill over the disease hierarchy -> exports and reports

Stages that are expensive or read by several later steps (the decoded label
table, passages, current replies, links, the lists, the downfilled lists) are
written once to the run folder and read back, which cuts lineage and lets a
failed task restart from the last written stage. Everything else stays a lazy
Catalyst plan.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxedges.operators import edges as E
from rxedges.operators import intake as I
from rxedges.operators import linking as LK
from rxedges.operators import mentions as M
from rxedges.operators import ontology as O
from rxedges.operators import replies as R
from rxedges.operators.reports import target_diseases
from rxedges.session import Workspace
from rxedges.sources import label_archives as LA
from rxedges.sources.tables import Tables


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 tables: Tables | None = None):
        self.spark = spark
        self.tables = tables or Tables(spark, data_dir)
        self.ws = workspace or Workspace(spark)
        # Jobs that quote label sections set this so that their pieces are decoded too.
        self.keep_pieces = False

    # ---- labels -------------------------------------------------------------------------
    @cached_property
    def parsed_labels(self) -> DataFrame:
        """Every non-junk archive decoded once (status, ids, ingredients, sections, codes)."""
        return LA.write_parsed(self.ws, self.tables.label_files, keep_pieces=self.keep_pieces)

    @cached_property
    def labels(self) -> DataFrame:
        """One row per readable label, a projection of the written decoded table."""
        return LA.label_rows(self.parsed_labels)

    @cached_property
    def label_quarantine(self) -> DataFrame:
        return self.ws.stage("label_quarantine", lambda: LA.quarantine(self.parsed_labels))

    # ---- passages and replies ---------------------------------------------------------
    @cached_property
    def passages(self) -> DataFrame:
        t = self.tables
        return self.ws.stage("passages", lambda: I.passage_corpus(self.labels, t.ema_medicines, t.pmda_approvals))

    @cached_property
    def current_replies(self) -> DataFrame:
        return self.ws.stage("current_replies", lambda: R.current_replies(self.tables.model_replies))

    @cached_property
    def indication_mentions(self) -> DataFrame:
        """Written mention items without passage text (lists fetch text per pair)."""
        return self.ws.stage("indication_mentions",
                             lambda: M.indication_mentions(self.passages, self.current_replies, with_text=False))

    @cached_property
    def contraindication_mentions(self) -> DataFrame:
        return self.ws.stage("contraindication_mentions",
                             lambda: M.contraindication_mentions(self.passages, self.current_replies,
                                                                 with_text=False))

    @cached_property
    def indication_texts(self) -> DataFrame:
        return M.passage_texts(self.passages, I.INDICATION)

    @cached_property
    def contraindication_texts(self) -> DataFrame:
        return M.passage_texts(self.passages, I.CONTRAINDICATION)

    @cached_property
    def tags(self) -> DataFrame:
        return R.tag_table(self.current_replies)

    # ---- linking -----------------------------------------------------------------------
    @cached_property
    def names(self) -> DataFrame:
        return LK.mention_names(self.indication_mentions, self.contraindication_mentions, self.passages)

    @cached_property
    def links(self) -> DataFrame:
        t = self.tables
        out = self.ws.stage("links", lambda: LK.link_names(self.names, t.concept_synonyms, t.concept_equivalents))
        self.ws.stage("link_rejects", lambda: out.where(F.col("status") != LK.OK))
        return out

    # ---- indication list --------------------------------------------------------------
    @cached_property
    def linked_indication_mentions(self) -> DataFrame:
        """Every indication mention with canonical ids; linked and overridden per source, then stacked."""
        def build() -> DataFrame:
            per_source = [
                E.link_mentions_of_source(self.indication_mentions, self.links, self.tables.drug_overrides, s)
                for s in I.SOURCES
            ]
            return reduce(DataFrame.unionByName, per_source)
        return self.ws.stage("indication_mentions_linked", build)

    @cached_property
    def surviving_indication_mentions(self) -> DataFrame:
        return self.linked_indication_mentions.where(E.is_linked())

    @cached_property
    def indication_rejects(self) -> DataFrame:
        return self.ws.stage("indication_rejects", lambda: self.linked_indication_mentions.where(~E.is_linked()))

    @cached_property
    def indication_list(self) -> DataFrame:
        self.indication_rejects
        return self.ws.stage("indication_list", lambda: E.indication_pairs(self.surviving_indication_mentions,
                                                       self.indication_texts))

    # ---- contraindication list ----------------------------------------------------------
    @cached_property
    def linked_contraindication_mentions(self) -> DataFrame:
        def build() -> DataFrame:
            return (
                self.contraindication_mentions
                .join(LK.link_side(self.links, "disease", "disease").drop("disease_status"), "disease_name", "left")
                .join(LK.link_side(self.links, "drug", "drug").drop("drug_status"), "drug_name", "left")
            )
        return self.ws.stage("contraindication_mentions_linked", build)

    @cached_property
    def contraindication_list(self) -> DataFrame:
        linked = self.linked_contraindication_mentions
        self.ws.stage("contraindication_rejects", lambda: linked.where(~E.is_linked()))
        return self.ws.stage("contraindication_list",
                             lambda: E.contraindication_pairs(linked.where(E.is_linked()), self.tags,
                                                             self.contraindication_texts))

    # ---- hierarchy -----------------------------------------------------------------------
    @cached_property
    def hierarchy(self) -> DataFrame:
        return self.ws.stage("hierarchy", lambda: O.hierarchy(self.tables.disease_edges))

    @cached_property
    def disease_nodes(self) -> DataFrame:
        return self.tables.disease_nodes

    @cached_property
    def below(self) -> DataFrame:
        """(src, node, depth): every disease and those below it."""
        return O.stored_closure(self.hierarchy)

    @cached_property
    def expanded(self) -> DataFrame:
        """The same for downfill, which doesn't expand diseases with 100 or more children."""
        return O.stored_closure(O.expandable_edges(self.hierarchy, 99))

    @cached_property
    def downfilled_indications(self) -> DataFrame:
        return self.ws.stage("indications_downfilled",
                             lambda: O.downfill(self.indication_list, self.expanded, self.disease_nodes))

    @cached_property
    def downfilled_contraindications(self) -> DataFrame:
        return self.ws.stage("contraindications_downfilled",
                             lambda: O.downfill(self.contraindication_list, self.expanded, self.disease_nodes))

    @cached_property
    def target_disease_ids(self) -> DataFrame:
        return target_diseases(self.tables.target_entities).select("id")
