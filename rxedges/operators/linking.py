"""Entity linking against the synonym and equivalence tables.

Names are linked on their normal form (lower-case, ASCII letters, digits and
single spaces), so case and punctuation never split a concept. Every lookup is
an equi-join on distinct names; the synonym side is reduced to one row per
normal form before it meets the names. Candidates share tokens with a name and are
looked up by subsets of these, each of which keeps only its best concepts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxedges.functions.text import distinct_tokens, jaccard, normal_form, tokens
from rxedges.session import Workspace

OK, NO_MATCH, NO_CANONICAL = "ok", "no_match", "no_canonical"
#: The most frequent tokens of a form, whose subsets candidates are looked up by.
SUBSET_TOKENS = 8
LINK_COLUMNS = ["concept_type", "name", "hit_id", "hit_label", "canonical_id", "canonical_label", "status"]


def mention_names(ind_mentions: DataFrame, contra_mentions: DataFrame, corpus: DataFrame) -> DataFrame:
    """Distinct (concept_type, name): disease names of both mention tables, drug names of passages."""
    diseases = ind_mentions.select("disease_name").unionByName(contra_mentions.select("disease_name"))
    diseases = diseases.select(F.lit("disease").alias("concept_type"), F.col("disease_name").alias("name"))
    drugs = corpus.select(F.lit("drug").alias("concept_type"), F.col("drug_name").alias("name"))
    return diseases.unionByName(drugs).where(F.col("name").isNotNull()).distinct()


def synonym_forms(synonyms: DataFrame) -> DataFrame:
    """(concept_type, nf, curie, label) for every synonym with a non-empty normal form."""
    forms = synonyms.select("concept_type", normal_form("synonym").alias("nf"), "curie", "label")
    return forms.where(F.col("nf") != "")


def curie_labels(synonyms: DataFrame) -> DataFrame:
    """(concept_type, curie, label): the smallest label of each curie."""
    return synonyms.groupBy("concept_type", "curie").agg(F.min("label").alias("label"))


def _equivalents(equivalents: DataFrame, id_col: str = "hit_id") -> DataFrame:
    return equivalents.select(
        F.col("curie").alias(id_col), "canonical_id", "canonical_label", F.lit(True).alias("_known")
    )


def link_names(names: DataFrame, synonyms: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Link each (concept_type, name) to its smallest matching curie and canonical id."""
    hits = synonym_forms(synonyms).groupBy("concept_type", "nf").agg(
        F.min(F.struct("curie", "label")).alias("h")
    )
    keyed = names.select("concept_type", "name", normal_form("name").alias("nf"))
    linked = (
        keyed.join(hits, ["concept_type", "nf"], "left")
        .select("concept_type", "name", F.col("h.curie").alias("hit_id"), F.col("h.label").alias("hit_label"))
        .join(_equivalents(equivalents), "hit_id", "left")
    )
    status = (
        F.when(F.col("hit_id").isNull(), F.lit(NO_MATCH))
        .when(F.col("_known").isNull(), F.lit(NO_CANONICAL))
        .otherwise(F.lit(OK))
    )
    return linked.select(
        "concept_type", "name", "hit_id", "hit_label",
        F.when(status == OK, F.col("canonical_id")).alias("canonical_id"),
        F.when(status == OK, F.col("canonical_label")).alias("canonical_label"),
        status.alias("status"),
    )


def link_side(links: DataFrame, concept_type: str, prefix: str) -> DataFrame:
    """Columns ``<prefix>_name, <prefix>_id, <prefix>_label, <prefix>_status`` for joining to mentions."""
    return links.where(F.col("concept_type") == concept_type).select(
        F.col("name").alias(f"{prefix}_name"),
        F.col("canonical_id").alias(f"{prefix}_id"),
        F.col("canonical_label").alias(f"{prefix}_label"),
        F.col("status").alias(f"{prefix}_status"),
    )


def _ordered_tokens(forms: DataFrame, form_id: str, frequency: DataFrame) -> DataFrame:
    """(form_id, size, t): the number of distinct tokens, and those that synonyms have, rarest first."""
    words = forms.select(form_id, F.size("t").alias("size"), F.explode("t").alias("tok")).join(frequency, "tok")
    return words.groupBy(form_id, "size").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n", "tok"))), lambda w: w["tok"]).alias("t"))


def _early() -> Column:
    """All of the tokens ``t`` but the most frequent ones whose subsets are looked up."""
    return F.slice("t", F.lit(1), F.greatest(F.size("t") - SUBSET_TOKENS, F.lit(0)))


def _late() -> Column:
    """The most frequent of the tokens ``t``."""
    return F.slice("t", F.greatest(F.size("t") - SUBSET_TOKENS, F.lit(0)) + 1, F.lit(SUBSET_TOKENS))


def _subsets(words: Column) -> Column:
    """A hash for every subset of ``words``. The bits of its place tell the members, so the empty one comes first."""
    return F.aggregate(F.transform(words, lambda w: F.xxhash64(w)), F.array(F.lit(0).cast("long")),
                       lambda found, h: F.concat(found, F.transform(found, lambda x: x.bitwiseXOR(h))))


def _jaccard_of_sizes(shared: str, size: str, other: str) -> Column:
    return F.col(shared) / (F.col(size) + F.col(other) - F.col(shared))


def _scored_pairs(names: DataFrame, synonyms: DataFrame, probes: Column, offers: Column) -> DataFrame:
    """(nid, sid, score) where the first shared token is one of the name's ``probes`` and the synonym's ``offers``."""
    probed = names.select("nid", "size", "t", F.explode(probes).alias("tok"))
    held = synonyms.select("sid", F.col("size").alias("ssize"), F.col("t").alias("st"), F.explode(offers).alias("tok"))
    # Both sides list tokens in one order, so each pair passes at its first shared token only.
    both = probed.join(held, "tok").withColumn("both", F.array_intersect("t", "st")).where(F.col("both")[0] == F.col("tok"))
    return both.withColumn("n", F.size("both")).select("nid", "sid", _jaccard_of_sizes("n", "size", "ssize").alias("score"))


def _best_by_subset(names: DataFrame, synonyms: DataFrame, ws: Workspace, k: int) -> DataFrame:
    """(nid, curie, score) with the k best concepts of every name among those that share late tokens only.

    Of all synonyms that hold a subset of tokens, those with the fewest tokens score best, whatever
    the name. So k concepts per subset are enough, however many share it. A score counts the tokens
    of the subset only; it is the full one where these are all that the two share.
    """
    asked = ws.write(names.select("nid", "size", F.posexplode(_subsets(_late())).alias("members", "subset")).where("members > 0")
                     .select("nid", "size", F.bit_count("members").alias("n"), "subset"), "name_subsets")
    # Grouped by concept first, so that the many subsets of its synonyms are merged where they are made.
    held = synonyms.repartition("curie").select("curie", "size", F.posexplode(_subsets(_late())).alias("members", "subset")).where(
        "members > 0").groupBy("curie", "subset").agg(F.min("size").alias("ssize"))
    order = Window.partitionBy("subset").orderBy("ssize", "curie")
    best = held.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).groupBy("subset").agg(
        F.sort_array(F.collect_list(F.struct("ssize", "curie"))).alias("held"))
    best = ws.write(best.join(asked.select("subset").distinct(), "subset", "left_semi"), "concepts_by_subset")

    ends = best.select("subset", F.col("held")[0]["ssize"].alias("fewest"), F.get("held", F.lit(k - 1))["ssize"].alias("kth"))
    least = F.max(_jaccard_of_sizes("n", "size", "kth")).over(Window.partitionBy("nid"))
    useful = asked.join(ends, "subset").withColumn("least", F.coalesce(least, F.lit(0.0))).where(
        _jaccard_of_sizes("n", "size", "fewest") >= F.col("least"))
    return useful.join(best, "subset").select("nid", "size", "n", "least", F.inline("held")).withColumn(
        "score", _jaccard_of_sizes("n", "size", "ssize")).where("score >= least").select("nid", "curie", "score")


def candidate_concepts(names: DataFrame, synonyms: DataFrame, concept_type: str = "disease",
                       k: int = 30) -> DataFrame:
    """Up to k ranked candidate concepts per name, by shared normal-form tokens.

    score is 1.0 for an equal normal form, else the token Jaccard index. Names meet
    synonyms by the subsets of tokens that they share, of which each keeps its k best concepts; so the work
    per name doesn't grow with the synonyms that share a common token. Forms with more than
    ``SUBSET_TOKENS`` tokens also meet by each of their rarer ones. Nothing is
    left out: the candidates are those of a full comparison.
    Names with equal normal forms are scored once, and the pairs carry
    hashes of their forms; texts are joined back to the top k only.
    """
    ws = Workspace(names.sparkSession)
    n = ws.write(names.select("name", normal_form("name").alias("nf")).where("nf <> ''").distinct(), "names").select(
        "name", F.xxhash64("nf").alias("nid"), F.array_distinct(F.split("nf", " ")).alias("t"))
    forms = synonym_forms(synonyms.where(F.col("concept_type") == concept_type))
    forms = forms.select("nf", F.xxhash64("nf").alias("sid"), "curie").distinct()
    s = forms.select("sid", F.array_distinct(F.split("nf", " ")).alias("t")).distinct()
    frequency = s.select(F.explode("t").alias("tok")).groupBy("tok").agg(F.count("*").alias("n"))
    s = ws.write(_ordered_tokens(s, "sid", frequency), "synonym_tokens")
    sought = ws.write(_ordered_tokens(n.select("nid", "t").distinct(), "nid", frequency), "name_tokens")
    curies = forms.select("sid", "curie")

    long_forms = _scored_pairs(sought, s, _early(), F.col("t")).unionByName(_scored_pairs(sought, s, _late(), _early()))
    scored = _best_by_subset(sought, s.join(curies, "sid"), ws, k).unionByName(
        long_forms.join(curies, "sid").select("nid", "curie", "score"))
    w = Window.partitionBy("nid").orderBy(F.col("score").desc(), F.col("curie").asc())
    ranked = scored.repartition("nid").groupBy("nid", "curie").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(w)).where(F.col("rank") <= k)
    labels = curie_labels(synonyms.where(F.col("concept_type") == concept_type)).drop("concept_type")
    return ranked.join(n.select("name", "nid"), "nid").join(labels, "curie", "left").select(
        "name", F.col("rank").cast("int").alias("rank"), "curie", "label", "score"
    )


def prefer_namespace(candidates: DataFrame, marker: str = "RXCUI") -> DataFrame:
    """Per name: the best-ranked candidate whose curie contains ``marker``, else rank 1."""
    preferred = F.col("curie").contains(marker)
    best = candidates.groupBy("name").agg(
        F.min_by(F.struct("curie", "label", "rank", preferred.alias("preferred")),
                 F.struct((~preferred).alias("other"), F.col("rank"))).alias("b")
    )
    return best.select("name", "b.curie", "b.label", "b.rank", "b.preferred")


def repair_failed_links(links: DataFrame, synonyms: DataFrame, equivalents: DataFrame) -> DataFrame:
    """Re-link names that found no synonym, letting the last word be a prefix.

    A name matches a synonym of its type with the same token count, equal
    leading tokens and a last token that starts the synonym's last token. The
    synonym side is expanded to every prefix of its last token, so the match
    is one exact equi-join with no pairwise prefix test.
    """
    failed = links.where(F.col("status") == NO_MATCH).select(
        "concept_type", "name", tokens("name").alias("t")
    ).where(F.size("t") >= 1)
    failed = failed.select(
        "concept_type", "name", F.size("t").alias("ntok"),
        F.array_join(F.slice("t", 1, F.size("t") - 1), " ").alias("head"),
        F.element_at("t", -1).alias("last"),
    )
    forms = synonym_forms(synonyms).select("concept_type", "curie", F.split("nf", " ").alias("t")).distinct()
    forms = forms.select(
        "concept_type", "curie", F.size("t").alias("ntok"),
        F.array_join(F.slice("t", 1, F.size("t") - 1), " ").alias("head"),
        F.element_at("t", -1).alias("slast"),
    )
    prefixes = forms.select(
        "concept_type", "curie", "ntok", "head",
        F.explode(F.expr("transform(sequence(1, length(slast)), i -> substring(slast, 1, i))")).alias("last"),
    ).distinct()
    hits = failed.join(prefixes, ["concept_type", "ntok", "head", "last"]).groupBy("concept_type", "name").agg(
        F.min("curie").alias("hit_id")
    )
    return hits.join(_equivalents(equivalents), "hit_id").select(
        "concept_type", "name", "hit_id", "canonical_id", "canonical_label"
    )


def patched_links(links: DataFrame, repairs: DataFrame) -> DataFrame:
    """The link table with the names of ``repair_failed_links`` linked; all other rows stay as they are."""
    found = repairs.select("concept_type", "name", *[F.col(c).alias(f"new_{c}") for c in ("hit_id", "canonical_id", "canonical_label")])
    new = F.col("new_hit_id").isNotNull()
    return links.join(found, ["concept_type", "name"], "left").select(*[
        F.when(new, F.lit(OK)).otherwise(F.col(c)).alias(c) if c == "status"
        else F.when(new, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if f"new_{c}" in found.columns
        else F.col(c) for c in links.columns])


def reviewed_links(links: DataFrame, kept: DataFrame, synonyms: DataFrame, equivalents: DataFrame) -> DataFrame:
    """The link table with each name at the id that ``kept`` (concept_type, name, chosen_id) gives; others count as no match."""
    chosen = links.select("concept_type", "name").join(kept, ["concept_type", "name"], "left").withColumnRenamed("chosen_id", "hit_id")
    labels = curie_labels(synonyms).select("concept_type", F.col("curie").alias("hit_id"), F.col("label").alias("hit_label"))
    known = chosen.join(labels, ["concept_type", "hit_id"], "left").join(_equivalents(equivalents), "hit_id", "left")
    status = F.when(F.col("hit_id").isNull(), NO_MATCH).when(F.col("_known").isNull(), NO_CANONICAL).otherwise(OK)
    return known.withColumn("status", status).select(*LINK_COLUMNS)


def linking_ambiguity(names: DataFrame, links: DataFrame, synonyms: DataFrame,
                      equivalents: DataFrame) -> DataFrame:
    """Names whose synonyms map to two or more canonical ids, with the id chosen."""
    keyed = names.select("concept_type", "name", normal_form("name").alias("nf"))
    matches = keyed.join(synonym_forms(synonyms).select("concept_type", "nf", "curie"), ["concept_type", "nf"])
    eq = equivalents.select("curie", F.col("canonical_id").alias("cid"))
    mapped = matches.join(eq, "curie", "left").select(
        "concept_type", "name", F.coalesce("cid", "curie").alias("cid")
    )
    grouped = mapped.groupBy("concept_type", "name").agg(F.array_sort(F.collect_set("cid")).alias("canonical_ids"))
    chosen = links.select("concept_type", "name", F.col("canonical_id").alias("chosen_id"))
    return grouped.where(F.size("canonical_ids") >= 2).join(chosen, ["concept_type", "name"], "left")


def verify_links(links: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Offline link review: verified when name and hit label share enough tokens."""
    ok = links.where(F.col("status") == OK)
    score = jaccard(distinct_tokens("name"), distinct_tokens("hit_label"))
    return ok.select(
        "concept_type", "name", "hit_id", "hit_label", score.alias("jaccard"),
        (score >= F.lit(threshold)).alias("verified"),
    )


def rerank_links(verified: DataFrame, candidates: DataFrame, equivalents: DataFrame,
                 threshold: float = 0.5) -> DataFrame:
    """Keep verified disease links; else the top candidate when it scores well enough."""
    diseases = verified.where(F.col("concept_type") == "disease")
    top = candidates.where(F.col("rank") == 1).select("name", F.col("curie").alias("cand"), F.col("score"))
    joined = diseases.join(top, "name", "left")
    chosen = (
        F.when(F.col("verified"), F.col("hit_id"))
        .when(F.col("score") >= F.lit(threshold), F.col("cand"))
    )
    choice = F.when(F.col("verified"), F.lit("first_hit")).when(F.col("score") >= F.lit(threshold), "reranked")
    picked = joined.select("name", chosen.alias("chosen_id"), choice.alias("choice")).where(
        F.col("chosen_id").isNotNull()
    )
    eq = equivalents.select(F.col("curie").alias("chosen_id"), "canonical_id", "canonical_label")
    return picked.join(eq, "chosen_id", "left").select(
        "name", "chosen_id", "choice", "canonical_id", "canonical_label"
    )


def mention_usage(ind_mentions: DataFrame, contra_mentions: DataFrame) -> DataFrame:
    """(concept_type, name, source) per mention row: diseases by name, drugs by passage drug."""
    ind = ind_mentions.select("source", "drug_name", "disease_name")
    con = contra_mentions.select(F.lit("FDA").alias("source"), "drug_name", "disease_name")
    both = ind.unionByName(con)
    return both.select(
        "source",
        F.explode(F.array(
            F.struct(F.lit("disease").alias("concept_type"), F.col("disease_name").alias("name")),
            F.struct(F.lit("drug").alias("concept_type"), F.col("drug_name").alias("name")),
        )).alias("u"),
    ).select("u.concept_type", "u.name", "source")


def unlinked_mentions(links: DataFrame, ind_mentions: DataFrame, contra_mentions: DataFrame) -> DataFrame:
    """Names that failed to link, with how many mention rows use them and from where."""
    failed = links.where(F.col("status") != OK).select("concept_type", "name", "status")
    usage = mention_usage(ind_mentions, contra_mentions).groupBy("concept_type", "name").agg(
        F.count(F.lit(1)).alias("mentions"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    return failed.join(usage, ["concept_type", "name"], "left").select(
        "concept_type", "name", "status",
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
    )


def resolve_pairs(ind_mentions: DataFrame, contra_mentions: DataFrame, links: DataFrame) -> DataFrame:
    """Older two-sided link of every mention; unlinked indication diseases are dropped."""
    ind = ind_mentions.select(F.lit("indication").alias("polarity"), "source", "passage_key", "item_no",
                              "drug_name", "disease_name")
    con = contra_mentions.select(F.lit("contraindication").alias("polarity"), F.lit("FDA").alias("source"),
                                 "passage_key", "item_no", "drug_name", "disease_name")
    rows = (
        ind.unionByName(con)
        .join(link_side(links, "drug", "drug"), "drug_name", "left")
        .join(link_side(links, "disease", "disease"), "disease_name", "left")
    )
    rows = rows.where((F.col("polarity") == "contraindication") | (F.col("disease_status") == OK))
    return rows.select(
        "polarity", "source", "passage_key", "item_no", "drug_name", "disease_name",
        "drug_id", "drug_label", "disease_id", "disease_label", "drug_status", "disease_status",
    )
