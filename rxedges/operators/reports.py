"""Coverage, overlap and count reports over the finished lists.

Every report returns a DataFrame; nothing is printed or collected. Counts of
distinct items are exact grouped aggregates unless the name says approximate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxedges.functions.text import tokens
from rxedges.sources.label_archives import is_junk

PAIR = ["drug_id", "disease_id"]


def _cardinality(df: DataFrame, name: str, drug: str, disease: str, approx: bool = False) -> DataFrame:
    pair = F.when(F.col(drug).isNotNull() & F.col(disease).isNotNull(), F.struct(drug, disease))
    if approx:
        def distinct(c):
            return F.approx_count_distinct(c, 0.01)
        pair = F.when(F.col(drug).isNotNull() & F.col(disease).isNotNull(),
                      F.concat(F.col(drug), F.lit("\u0000"), F.col(disease)))
    else:
        def distinct(c):
            return F.countDistinct(c)
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct(F.col(drug)).alias("drugs"),
        distinct(F.col(disease)).alias("diseases"),
        distinct(pair).alias("pairs"),
    )
    if approx:
        out = out.select("rows", *[F.least(F.col(c), F.col("rows")).alias(c) for c in ("drugs", "diseases", "pairs")])
    return out.select(F.lit(name).alias("list"), "rows", "drugs", "diseases", "pairs")


def edge_cardinalities(lists: dict[str, DataFrame], reference_pairs: DataFrame, approx: bool = False) -> DataFrame:
    """Rows and distinct drugs, diseases and pairs per list and per reference graph."""
    parts = [_cardinality(df, name, "drug_id", "disease_id", approx) for name, df in lists.items()]
    kgs = reference_pairs.groupBy("kg").agg(
        F.count(F.lit(1)).alias("rows"),
        *([F.approx_count_distinct("drug", 0.01).alias("drugs"),
           F.approx_count_distinct("disease", 0.01).alias("diseases"),
           F.approx_count_distinct(F.concat("drug", F.lit("\u0000"), "disease"), 0.01).alias("pairs")]
          if approx else
          [F.countDistinct("drug").alias("drugs"), F.countDistinct("disease").alias("diseases"),
           F.countDistinct("drug", "disease").alias("pairs")]),
    )
    kgs = kgs.select(F.col("kg").alias("list"), "rows",
                     *[F.least(F.col(c), F.col("rows")).alias(c) for c in ("drugs", "diseases", "pairs")])
    return reduce(DataFrame.unionByName, parts, kgs)


def polarity_counts(downfilled: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("total"), F.count_if(~F.col("inferred")).alias("asserted"),
               F.count_if(F.col("inferred")).alias("inferred")).select(F.lit(name).alias("polarity"), "*")
        for name, df in downfilled.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def novel_edges(indications: DataFrame, reference_pairs: DataFrame, kg: str = "kg_a") -> DataFrame:
    theirs = reference_pairs.where(F.col("kg") == kg).select(F.col("drug").alias("drug_id"),
                                                              F.col("disease").alias("disease_id"))
    ours = indications.select(*PAIR).distinct()
    return ours.join(theirs, PAIR, "left_anti").select(F.col("drug_id").alias("source"),
                                                       F.col("disease_id").alias("target"))


def target_diseases(targets: DataFrame) -> DataFrame:
    """Distinct non-null target disease ids with their smallest non-null label."""
    return targets.where((F.col("entity_type") == "disease") & F.col("curie").isNotNull()).groupBy(
        F.col("curie").alias("id")).agg(F.min("label").alias("label"))


def uncovered_diseases(targets: DataFrame, downfilled: DataFrame) -> DataFrame:
    covered = downfilled.select(F.col("disease_id").alias("id")).distinct()
    return target_diseases(targets).join(covered, "id", "left_anti").select(
        F.col("id").alias("disease_id"), "label")


def flag_in_disease_list(downfilled: DataFrame, targets: DataFrame) -> DataFrame:
    ids = target_diseases(targets).select(F.col("id").alias("disease_id"), F.lit(True).alias("hit"))
    return downfilled.join(ids, "disease_id", "left").select(
        "drug_id", "disease_id", "inferred", F.coalesce("hit", F.lit(False)).alias("in_target"))


def drug_list_overlap(indications: DataFrame, contraindications: DataFrame, targets: DataFrame) -> DataFrame:
    ours = indications.select(F.col("drug_label").alias("label")).unionByName(
        contraindications.select(F.col("drug_label").alias("label"))
    ).where(F.col("label").isNotNull()).distinct().withColumn("ours", F.lit(True))
    theirs = targets.where((F.col("entity_type") == "drug") & F.col("label").isNotNull()).select(
        "label").distinct().withColumn("theirs", F.lit(True))
    both = ours.join(theirs, "label", "full")
    region = (F.when(F.col("ours") & F.col("theirs"), "both").when(F.col("ours"), "ours_only")
              .otherwise("list_only"))
    return both.select("label", region.alias("region"))


_VENN = [(a, b, c) for a in (True, False) for b in (True, False) for c in (True, False) if a or b or c]


def three_way_overlap(reference_pairs: DataFrame, indications: DataFrame, first: str = "kg_a",
                      second: str = "kg_b") -> DataFrame:
    """Items in exactly each combination of three sets, for drugs and for pairs (seven regions each)."""
    spark = indications.sparkSession

    def tagged(level: str) -> DataFrame:
        kg = reference_pairs.where(F.col("kg").isin(first, second)).select(
            F.when(F.col("kg") == first, 1).otherwise(2).alias("bit"),
            F.col("drug").alias("drug_id"), F.col("disease").alias("disease_id"))
        ours = indications.select(F.lit(4).alias("bit"), *PAIR)
        both = kg.unionByName(ours)
        key = F.col("drug_id") if level == "drug" else F.struct(*PAIR)
        return both.where(F.col("drug_id").isNotNull() if level == "drug"
                          else F.col("drug_id").isNotNull() & F.col("disease_id").isNotNull()).groupBy(
            key.alias("item")).agg(F.bit_or("bit").alias("mask")).groupBy("mask").agg(
            F.count(F.lit(1)).alias("items")).select(F.lit(level).alias("level"), "mask", "items")

    counted = tagged("drug").unionByName(tagged("pair"))
    regions = spark.createDataFrame(
        [(lvl, a, b, c, (1 if a else 0) | (2 if b else 0) | (4 if c else 0))
         for lvl in ("drug", "pair") for a, b, c in _VENN],
        "level string, in_first boolean, in_second boolean, in_third boolean, mask int",
    )
    return regions.join(counted, ["level", "mask"], "left").select(
        "level", "in_first", "in_second", "in_third", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def regulator_agreement(indications: DataFrame) -> DataFrame:
    return indications.groupBy("fda", "ema", "pmda").agg(
        F.count(F.lit(1)).alias("pairs"), F.countDistinct("drug_id").alias("drugs"))


def conflicts(ind_downfilled: DataFrame, con_downfilled: DataFrame) -> DataFrame:
    i = ind_downfilled.select(*PAIR, F.col("drug_label").alias("i_drug"), F.col("disease_label").alias("i_dis"),
                              F.col("inferred").alias("indication_inferred"))
    c = con_downfilled.select(*PAIR, F.col("drug_label").alias("c_drug"), F.col("disease_label").alias("c_dis"),
                              F.col("inferred").alias("contraindication_inferred"))
    return i.join(c, PAIR).select(
        *PAIR, F.coalesce("i_drug", "c_drug").alias("drug_label"), F.coalesce("i_dis", "c_dis").alias("disease_label"),
        "indication_inferred", "contraindication_inferred")


def drug_indication_profile(downfilled: DataFrame) -> DataFrame:
    return downfilled.groupBy("drug_id").agg(
        F.min(F.when(~F.col("inferred"), F.col("drug_label"))).alias("drug_label"),
        F.count_if(~F.col("inferred")).alias("asserted"),
        F.count_if(F.col("inferred")).alias("inferred"),
        (F.bool_or("fda").cast("int") + F.bool_or("ema").cast("int") + F.bool_or("pmda").cast("int")).alias(
            "regulators"),
    )


def disease_drug_counts(downfilled: DataFrame) -> DataFrame:
    return downfilled.groupBy("disease_id").agg(
        F.min("disease_label").alias("disease_label"),
        F.countDistinct(F.when(~F.col("inferred"), F.col("drug_id"))).alias("direct"),
        F.countDistinct("drug_id").alias("total"),
    )


def canonical_reference_pairs(reference_pairs: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Distinct (kg, drug_id, disease_id) of the other knowledge graphs, with canonical ids where known."""
    eq = equivalents.select("curie", "canonical_id")
    return (
        reference_pairs.join(eq.withColumnRenamed("curie", "drug"), "drug", "left")
        .withColumn("drug_id", F.coalesce("canonical_id", "drug")).drop("canonical_id")
        .join(eq.withColumnRenamed("curie", "disease"), "disease", "left")
        .withColumn("disease_id", F.coalesce("canonical_id", "disease"))
        .select("kg", *PAIR).distinct()
    )


def reference_coverage_by_kg(reference_pairs: DataFrame, equivalents: DataFrame, indications: DataFrame) -> DataFrame:
    mapped = canonical_reference_pairs(reference_pairs, equivalents)
    ours = indications.select(*PAIR).distinct()
    kgs = mapped.join(ours.withColumn("shared", F.lit(True)), PAIR, "left").groupBy("kg").agg(
        F.count(F.lit(1)).alias("kg_pairs"), F.count_if(F.col("shared").isNotNull()).alias("shared"))
    ours_n = ours.count()
    return kgs.select("kg", "kg_pairs", "shared", (F.lit(ours_n) - F.col("shared")).alias("ours_only"))


def related_reference_pairs(references: DataFrame, indications: DataFrame, below: DataFrame) -> DataFrame:
    """How each pair of the other knowledge graphs relates to our indications, across the disease hierarchy.

    ``references`` has distinct (kg, drug_id, disease_id), ``below`` is the hierarchy's closure. Of the listed diseases of the
    drug, the same one is preferred to an ancestor and that to a descendant, then fewer
    steps, then the smaller id.
    """
    listed = indications.select("drug_id", F.col("disease_id").alias("ours")).distinct()
    key = ["kg", *PAIR]
    same = references.join(listed.withColumnRenamed("ours", "disease_id"), PAIR).select(
        *key, F.lit(0).alias("rank"), F.lit(0).alias("steps"), F.col("disease_id").alias("ours"))
    # Both start from the lower disease, since ancestors are few even below a hub.
    broader = references.join(below.select(F.col("node").alias("disease_id"), F.col("src").alias("ours"), F.col("depth").alias("steps")),
                              "disease_id").join(listed, ["drug_id", "ours"]).select(*key, F.lit(1).alias("rank"), "steps", "ours")
    narrower = listed.join(below.select(F.col("node").alias("ours"), F.col("src").alias("disease_id"), F.col("depth").alias("steps")),
                           "ours").join(references, PAIR).select(*key, F.lit(2).alias("rank"), "steps", "ours")
    best = same.unionByName(broader).unionByName(narrower).groupBy(*key).agg(F.min(F.struct("rank", "steps", "ours")).alias("best"))
    drugs = listed.select("drug_id", F.lit(True).alias("drug_listed")).distinct()
    relation = (F.when(F.col("best.rank") == 0, "same").when(F.col("best.rank") == 1, "broader").when(F.col("best.rank") == 2, "narrower")
                .when(F.col("drug_listed"), "other_disease").otherwise("unlisted_drug"))
    return references.join(best, key, "left").join(drugs, "drug_id", "left").select(
        *key, relation.alias("relation"), F.col("best.ours").alias("our_disease_id"), F.col("best.steps").alias("steps"))


def without_authorisation(medicines: DataFrame, indications: DataFrame) -> DataFrame:
    """Listed drugs that have medicines, none of them authorised, with their statuses.

    ``medicines`` has drug_id, product_number and authorisation_status; a null status is not authorised.
    """
    found = medicines.where("drug_id is not null").groupBy("drug_id").agg(
        F.array_sort(F.collect_set("authorisation_status")).alias("statuses"),
        F.countDistinct("product_number").alias("medicines"))
    listed = indications.groupBy("drug_id").agg(F.count("*").alias("pairs"))
    return found.where(~F.array_contains("statuses", "Authorised")).join(listed, "drug_id")


def mention_frequency_topk(mentions: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent non-blank disease names, with the passages using them."""
    named = mentions.where(F.trim("disease_name") != "")
    counts = named.groupBy("disease_name").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("source", "passage_key").alias("passages"),
    )
    top = counts.orderBy(F.col("mentions").desc(), F.col("disease_name").asc()).limit(k)
    w = Window.orderBy(F.col("mentions").desc(), F.col("disease_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "disease_name", "mentions", "passages")


def trial_slice(indications: DataFrame, offset: int = 0, n: int = 1000) -> DataFrame:
    """Rows offset+1 .. offset+n in (drug_id, disease_id) order, with their position."""
    page = indications.orderBy(*PAIR).offset(offset).limit(n) if offset else indications.orderBy(*PAIR).limit(n)
    w = Window.orderBy(*PAIR)
    return page.select((F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("pos"),
                       "drug_id", "disease_id", "disease_label", "fda", "ema", "pmda")


class TooFewRows(ValueError):
    """The sample asks for more rows than the input has."""


def evaluation_sample(indications: DataFrame, n: int = 100, seed: int = 17) -> DataFrame:
    """Exactly n rows drawn uniformly without replacement; raises when fewer exist.

    Each row gets a seeded hash of its key as a random draw; the n smallest
    draws are a uniform sample without replacement. The draw depends only on
    the row, never on partitioning, so a recomputed stage draws the same rows.
    """
    total = indications.count()
    if total < n:
        raise TooFewRows(f"evaluation sample needs {n} rows, the list has {total}")
    draw = F.xxhash64(F.lit(seed), *PAIR)
    return indications.withColumn("_draw", draw).orderBy("_draw", *PAIR).limit(n).drop("_draw")


def evaluation_draws(indications: DataFrame, n: int = 100, seed: int = 17, bucket_rows: int = 10_000) -> DataFrame:
    """Exactly n rows drawn with replacement, numbered by ``draw_no`` from 1; raises when there is no row to draw.

    Every row has a place in an order that only its key decides: first by a hash bucket, then within it.
    Each draw is a place, so the draws don't depend on partitioning, and no task sorts more than a bucket.
    """
    total = indications.count()
    if n and not total:
        raise TooFewRows("nothing to draw from: the list is empty")
    bucket = F.pmod(F.xxhash64(*PAIR), F.lit(-(-total // bucket_rows) or 1))
    rows = indications.withColumn("_bucket", bucket)
    sizes = rows.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    placed = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*PAIR))).join(sizes, "_bucket")
    placed = placed.withColumn("_place", F.col("_before") + F.col("_rank") - 1)
    draws = indications.sparkSession.range(1, n + 1).select(
        F.col("id").alias("draw_no"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1))).alias("_place"))
    return draws.join(placed, "_place").select("draw_no", *indications.columns)


def status_counts(stage: str, df: DataFrame, status) -> DataFrame:
    """(stage, status, rows) for one stage of a job."""
    return df.groupBy(F.lit(stage).alias("stage"), status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def ontology_sufficiency(indications: DataFrame) -> DataFrame:
    """Whether the linked disease label keeps every token of the disease name."""
    missing = F.array_sort(F.array_except(tokens("disease_name"), tokens("disease_label")))
    known = F.col("disease_label").isNotNull()
    return indications.select(
        *PAIR, "disease_name", "disease_label",
        F.when(known, F.size(missing) == 0).alias("sufficient"),
        F.when(known, missing).alias("missing_tokens"),
    )


def stage_yield(label_files: DataFrame, parsed: DataFrame, labels: DataFrame, passages: DataFrame,
                current: DataFrame, links: DataFrame) -> DataFrame:
    """(stage, status, rows) for archives, sections, replies and links."""
    archive = label_files.select("path").join(parsed.select("path", "status"), "path", "left").select(
        F.when(is_junk("path"), F.lit("skipped")).otherwise(F.col("status")).alias("status"))

    def found(c: str):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), "found").otherwise("missing")

    task = F.when(F.col("polarity") == "indication", "indication_list").otherwise("contraindication_list")
    replied = passages.select("source", F.col("passage_key").alias("subject"), task.alias("task")).join(
        current.select("task", "source", "subject", F.lit(True).alias("has")), ["task", "source", "subject"], "left")
    parts = [
        status_counts("archive", archive, F.col("status")),
        status_counts("indication_section", labels, found("indications_text")),
        status_counts("contraindication_section", labels, found("contraindications_text")),
        status_counts("reply", replied, F.when(F.col("has"), "replied").otherwise("pending")),
        status_counts("link_disease", links.where(F.col("concept_type") == "disease"), F.col("status")),
        status_counts("link_drug", links.where(F.col("concept_type") == "drug"), F.col("status")),
    ]
    return reduce(DataFrame.unionByName, parts)


def headline_counts(ind_downfilled: DataFrame, con_downfilled: DataFrame, signed: DataFrame,
                    uncovered: DataFrame, novel: DataFrame, overlap: DataFrame) -> DataFrame:
    """The ten headline metrics of the publishing stage as (metric, value)."""
    def count(name: str, df: DataFrame, cond=None) -> DataFrame:
        agg = F.count(F.lit(1)) if cond is None else F.count_if(cond)
        return df.agg(agg.alias("value")).select(F.lit(name).alias("metric"), F.col("value").cast("bigint"))

    parts = [
        count("indications_asserted", ind_downfilled, ~F.col("inferred")),
        count("indications_inferred", ind_downfilled, F.col("inferred")),
        count("contraindications_asserted", con_downfilled, ~F.col("inferred")),
        count("contraindications_inferred", con_downfilled, F.col("inferred")),
        count("signed_edges", signed),
        count("uncovered_target_diseases", uncovered),
        count("novel_pairs", novel),
        count("drugs_ours_only", overlap, F.col("region") == "ours_only"),
        count("drugs_list_only", overlap, F.col("region") == "list_only"),
        count("drugs_both", overlap, F.col("region") == "both"),
    ]
    return reduce(DataFrame.unionByName, parts)


def link_status_by_source(mentions: DataFrame, links: DataFrame) -> DataFrame:
    """Per source and polarity, how many mentions have each pair of drug and disease link status.

    ``mentions`` has source, polarity, drug_name and disease_name; ``share`` is out
    of all mentions of that source and polarity.
    """
    status = links.select("concept_type", "name", "status")
    drug = status.where("concept_type = 'drug'").select(F.col("name").alias("drug_name"), F.col("status").alias("drug_status"))
    disease = status.where("concept_type = 'disease'").select(F.col("name").alias("disease_name"),
                                                              F.col("status").alias("disease_status"))
    counted = (mentions.groupBy("source", "polarity", "drug_name", "disease_name").agg(F.count("*").alias("n"))
               .join(drug, "drug_name", "left").join(disease, "disease_name", "left")
               .groupBy("source", "polarity", "drug_status", "disease_status").agg(F.sum("n").alias("mentions")))
    whole = F.sum("mentions").over(Window.partitionBy("source", "polarity"))
    return counted.withColumn("share", F.col("mentions") / whole)
