"""Linked mentions to drug-disease lists, merges and exports.

A list has one row per canonical (drug_id, disease_id). Which mention supplies
the labels and text of a pair is fixed by an explicit order (source FDA, EMA,
PMDA, then passage key, then item number), never by partitioning, so results
do not change when Spark re-plans or retries a stage. "First" is a ``min_by``
aggregate, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxedges.operators.intake import source_rank
from rxedges.operators.linking import link_side

INDICATION_COLUMNS = ["drug_id", "drug_label", "disease_id", "disease_label", "disease_name",
                      "indications_text", "fda", "ema", "pmda"]
CONTRAINDICATION_COLUMNS = ["drug_id", "drug_label", "disease_id", "disease_label", "active_ingredient",
                            "contraindications_text", "disease_name", "is_allergen", "is_diagnostic_agent"]
PAIR = ["drug_id", "disease_id"]


def mention_order() -> Column:
    return F.struct(source_rank("source").alias("rank"), F.col("passage_key"), F.col("item_no"))


def override_winners(overrides: DataFrame, source: str) -> DataFrame:
    """Per name of one source: the curated mapping of the greatest row_no (nulls included)."""
    return overrides.where(F.col("source") == source).groupBy("name").agg(
        F.max_by(F.struct("curie", "curie_label"), "row_no").alias("o")
    ).select(F.col("name").alias("drug_name"), F.col("o.curie").alias("o_curie"),
             F.col("o.curie_label").alias("o_label"), F.lit(True).alias("o_hit"))


def with_overrides(rows: DataFrame, overrides: DataFrame, source: str) -> DataFrame:
    """``rows`` with drug_id and drug_label as curated for their drug_name, where that source has a mapping."""
    rows = rows.join(override_winners(overrides, source), "drug_name", "left")
    rows = rows.withColumn("drug_id", F.when(F.col("o_hit"), F.col("o_curie")).otherwise(F.col("drug_id")))
    rows = rows.withColumn("drug_label", F.when(F.col("o_hit"), F.col("o_label")).otherwise(F.col("drug_label")))
    return rows.drop("o_curie", "o_label", "o_hit")


def link_mentions_of_source(mentions: DataFrame, links: DataFrame, overrides: DataFrame | None,
                            source: str) -> DataFrame:
    """Attach canonical drug and disease ids to one source's mentions, then apply overrides."""
    rows = (
        mentions.where(F.col("source") == source)
        .join(link_side(links, "disease", "disease").drop("disease_status"), "disease_name", "left")
        .join(link_side(links, "drug", "drug").drop("drug_status"), "drug_name", "left")
    )
    if overrides is not None and source in ("EMA", "PMDA"):
        rows = with_overrides(rows, overrides, source)
    return rows


def is_linked() -> Column:
    return F.col("drug_id").isNotNull() & F.col("disease_id").isNotNull()


def with_text(rows: DataFrame, texts: DataFrame, out: str) -> DataFrame:
    """Attach passage text by the (t_source, t_key) columns of ``rows``, then drop them.

    Lists aggregate narrow mention rows and fetch each pair's text once,
    instead of carrying full passage texts through every item and shuffle.
    """
    t = texts.select(F.col("source").alias("t_source"), F.col("passage_key").alias("t_key"),
                     F.col("text").alias(out))
    return rows.join(t, ["t_source", "t_key"], "left").drop("t_source", "t_key")


def _first_struct(*extra: str):
    return F.struct("drug_label", "disease_label", "disease_name", *extra,
                    F.col("source").alias("t_source"), F.col("passage_key").alias("t_key"))


def indication_pairs(linked: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per pair with a flag per source; labels and text from the first mention."""
    agg = linked.groupBy(*PAIR).agg(
        F.min_by(_first_struct(), mention_order()).alias("f"),
        F.bool_or(F.col("source") == "FDA").alias("fda"),
        F.bool_or(F.col("source") == "EMA").alias("ema"),
        F.bool_or(F.col("source") == "PMDA").alias("pmda"),
    )
    rows = agg.select("drug_id", "f.drug_label", "disease_id", "f.disease_label", "f.disease_name",
                      "f.t_source", "f.t_key", "fda", "ema", "pmda")
    return with_text(rows, texts, "indications_text").select(*INDICATION_COLUMNS)


def first_source_flags(linked: DataFrame, texts: DataFrame) -> DataFrame:
    """As ``indication_pairs`` but only the first source's flag is set."""
    agg = linked.groupBy(*PAIR).agg(F.min_by(_first_struct(), mention_order()).alias("f"))
    rows = agg.select(
        "drug_id", "f.drug_label", "disease_id", "f.disease_label", "f.disease_name", "f.t_source", "f.t_key",
        (F.col("f.t_source") == "FDA").alias("fda"), (F.col("f.t_source") == "EMA").alias("ema"),
        (F.col("f.t_source") == "PMDA").alias("pmda"),
    )
    return with_text(rows, texts, "indications_text").select(*INDICATION_COLUMNS)


def contraindication_pairs(linked: DataFrame, tags: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per pair: first mention's labels and text, plus allergen and diagnostic tags."""
    first = F.min_by(
        F.struct("drug_label", "disease_label", "active_ingredient", "disease_name", "drug_name",
                 F.lit("FDA").alias("t_source"), F.col("passage_key").alias("t_key")),
        F.struct("passage_key", "item_no"),
    )
    agg = linked.groupBy(*PAIR).agg(first.alias("f")).select(
        "drug_id", "f.drug_label", "disease_id", "f.disease_label", "f.active_ingredient",
        "f.disease_name", "f.drug_name", "f.t_source", "f.t_key",
    )
    rows = with_text(agg, texts, "contraindications_text")
    return rows.join(tags, "drug_name", "left").select(*CONTRAINDICATION_COLUMNS)


def combine_evidence(linked: DataFrame, texts: DataFrame) -> DataFrame:
    """Per pair: distinct names and texts in order of first appearance, joined by '; '.

    Each value is first reduced to its first position per pair, so only
    distinct values, not every mention, are gathered for a pair; passage texts
    are fetched once per (pair, passage).
    """
    order = mention_order()
    names = linked.select(
        *PAIR, order.alias("o"),
        F.explode(F.array(
            F.struct(F.lit("drug").alias("k"), F.col("drug_name").alias("v")),
            F.struct(F.lit("disease").alias("k"), F.col("disease_name").alias("v")),
        )).alias("kv"),
    ).select(*PAIR, "o", "kv.k", "kv.v")
    passages = linked.groupBy(*PAIR, F.col("source").alias("t_source"), F.col("passage_key").alias("t_key")).agg(
        F.min(order).alias("o"))
    passage_texts = with_text(passages, texts, "v").select(*PAIR, "o", F.lit("text").alias("k"), "v")
    values = names.unionByName(passage_texts).where(F.col("v").isNotNull())
    firsts = values.groupBy(*PAIR, "k", "v").agg(F.min("o").alias("o"))

    def joined(kind: str) -> Column:
        vals = F.array_sort(F.collect_list(F.when(F.col("k") == kind, F.struct("o", "v"))))
        return F.array_join(F.transform(vals, lambda x: x["v"]), "; ")

    texts = firsts.groupBy(*PAIR).agg(
        joined("drug").alias("drug_names"), joined("disease").alias("disease_names"),
        joined("text").alias("texts"),
    )
    counts = linked.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.bool_or(F.col("source") == "FDA").alias("fda"),
        F.bool_or(F.col("source") == "EMA").alias("ema"),
        F.bool_or(F.col("source") == "PMDA").alias("pmda"),
    )

    def blank(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    return counts.join(texts, PAIR, "left").select(
        *PAIR, blank("drug_names").alias("drug_names"), blank("disease_names").alias("disease_names"),
        blank("texts").alias("texts"), "mentions", "fda", "ema", "pmda",
    )


def rollup_edge_names(linked: DataFrame) -> DataFrame:
    """Per pair: first non-null labels and sorted distinct ingredient and disease strings."""
    order = mention_order()
    agg = linked.groupBy(*PAIR).agg(
        F.min_by("drug_label", F.when(F.col("drug_label").isNotNull(), order)).alias("drug_label"),
        F.min_by("disease_label", F.when(F.col("disease_label").isNotNull(), order)).alias("disease_label"),
        F.array_sort(F.collect_set(F.translate("drug_name", "{}'", ""))).alias("ingredient_names"),
        F.array_sort(F.collect_set("disease_name")).alias("disease_names"),
    )
    return agg.select(*PAIR, "drug_label", "disease_label", "ingredient_names", "disease_names")


def source_list(linked: DataFrame, source: str, texts: DataFrame) -> DataFrame:
    """The list built from one source's mentions: (drug_id, drug_label, disease_id, disease_label, text)."""
    first = F.min_by(F.struct("drug_label", "disease_label", F.col("source").alias("t_source"),
                              F.col("passage_key").alias("t_key")), F.struct("passage_key", "item_no"))
    rows = linked.where(F.col("source") == source).groupBy(*PAIR).agg(first.alias("f")).select(
        "drug_id", "f.drug_label", "disease_id", "f.disease_label", "f.t_source", "f.t_key"
    )
    return with_text(rows, texts, "text")


def outer_merge_sources(linked: DataFrame, texts: DataFrame) -> DataFrame:
    """Full outer join of the EMA, PMDA and FDA lists on all four shared columns, nulls equal."""
    keys = ["drug_id", "drug_label", "disease_id", "disease_label"]

    def side(source: str, prefix: str) -> DataFrame:
        lst = source_list(linked, source, texts)
        return lst.select(*[F.col(k).alias(f"{prefix}_{k}") for k in keys],
                          F.col("text").alias(f"{source.lower()}_text"))

    def merge(left: DataFrame, lp: str, right: DataFrame, rp: str, out: str) -> DataFrame:
        cond = [F.col(f"{lp}_{k}").eqNullSafe(F.col(f"{rp}_{k}")) for k in keys]
        joined = left.join(right, cond, "full")
        texts = [c for c in joined.columns if c.endswith("_text")]
        return joined.select(*[F.coalesce(f"{lp}_{k}", f"{rp}_{k}").alias(f"{out}_{k}") for k in keys], *texts)

    ema_pmda = merge(side("EMA", "e"), "e", side("PMDA", "p"), "p", "m")
    allthree = merge(ema_pmda, "m", side("FDA", "f"), "f", "k")
    return allthree.select(*[F.col(f"k_{k}").alias(k) for k in keys], "ema_text", "pmda_text", "fda_text")


def ground_truth_union(indications: DataFrame, contraindications: DataFrame) -> DataFrame:
    """Indications and contraindications stacked with a flag for each."""
    ind = indications.select(
        "drug_id", "drug_label", "disease_id", "disease_label", "disease_name",
        F.lit(None).cast("string").alias("active_ingredient"),
        F.col("indications_text").alias("source_text"),
        F.lit(True).alias("indication"), F.lit(False).alias("contraindication"),
    )
    con = contraindications.select(
        "drug_id", "drug_label", "disease_id", "disease_label", "disease_name", "active_ingredient",
        F.col("contraindications_text").alias("source_text"),
        F.lit(False).alias("indication"), F.lit(True).alias("contraindication"),
    )
    return ind.unionByName(con)


def signed_edges(indications: DataFrame, contraindications: DataFrame) -> DataFrame:
    """drug_kg_node_id, disease_kg_node_id, indication: true for indications, false otherwise."""
    def signed(df: DataFrame, sign: bool) -> DataFrame:
        return df.select(F.col("drug_id").alias("drug_kg_node_id"), F.col("disease_id").alias("disease_kg_node_id"),
                         F.lit(sign).alias("indication"))
    return signed(indications, True).unionByName(signed(contraindications, False))


def renormalize(edges: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Add new_* id and label columns for both ends from the current equivalence table."""
    drug_eq = equivalents.select(F.col("curie").alias("drug_id"), F.col("canonical_id").alias("new_drug_id"),
                                 F.col("canonical_label").alias("new_drug_label"))
    disease_eq = equivalents.select(F.col("curie").alias("disease_id"),
                                    F.col("canonical_id").alias("new_disease_id"),
                                    F.col("canonical_label").alias("new_disease_label"))
    return edges.join(drug_eq, "drug_id", "left").join(disease_eq, "disease_id", "left").select(
        *edges.columns, "new_drug_id", "new_drug_label", "new_disease_id", "new_disease_label"
    )


def override_conflicts(overrides: DataFrame) -> DataFrame:
    """Names of one source mapped two or more times, with the winning (latest) mapping."""
    return overrides.groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("mappings"),
        F.size(F.collect_set(F.struct("curie"))).cast("bigint").alias("distinct_ids"),
        F.max_by(F.struct("curie", "curie_label"), "row_no").alias("w"),
    ).where(F.col("mappings") >= 2).select(
        "source", "name", "mappings", "distinct_ids",
        F.col("w.curie").alias("winner_curie"), F.col("w.curie_label").alias("winner_label"),
    )


# SQL over the input tables stating the same result, used to test the job above.
OVERRIDE_CONFLICTS_SQL = """
SELECT source, name, count(*) AS mappings, count(DISTINCT coalesce(curie, chr(0))) AS distinct_ids,
       max(CASE WHEN rn = 1 THEN curie END) AS winner_curie,
       max(CASE WHEN rn = 1 THEN curie_label END) AS winner_label
FROM (SELECT *, row_number() OVER (PARTITION BY source, name ORDER BY row_no DESC) AS rn FROM drug_overrides)
GROUP BY source, name
HAVING count(*) >= 2
"""
