"""Model-backed enrichment: requests, a pluggable backend, and a reply store.

A request is (task, source, subject) with a rendered ``request_text`` and a
``request_key`` that is equal exactly when task, model, instruction and input
are equal, so identical requests from different subjects are sent once.

``enrich`` sends only the distinct keys that have no stored reply yet, appends
the successful replies to the reply store (Parquet, keyed by request key) and
joins the stored replies back to every request. A failed request is simply
absent from the store: it affects only its own rows, and the next run sends
it again while never resending a request that already succeeded.

Backends turn a DataFrame of requests into replies. ``PandasBackend`` wraps a
per-batch Python function (for example a client of a hosted model) and runs it
inside Spark tasks with ``mapInPandas``; the number of partitions bounds the
concurrency. ``OfflineBackend`` answers with deterministic rules written as
Spark expressions, so the whole chain runs without a network.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxedges.functions.text import distinct_tokens, jaccard, tokens
from rxedges.operators.offline import ALLERGY_TOKENS, longest_matches, synonym_vocabulary
from rxedges.session import Workspace, ship_code

# Our own instructions, one per task; the request is the instruction, a space, then the input.
INSTRUCTIONS = {
    "indication_list": "List every disease or condition this drug label passage says the drug treats. "
                       "Answer with disease names separated by '|', or None if there are none.",
    "contraindication_list": "List every disease or condition in which this label passage says the drug must "
                             "not be used. Leave out allergies, hypersensitivity and drug interactions. "
                             "Answer with disease names separated by '|', or None.",
    "indication_context": "For each drug-disease pair in this passage, give a JSON array of objects with keys "
                          "drug, disease and context, where context lists objects such as patient_type, stage, "
                          "coadministration, mutation, previous_history or additional_details.",
    "allergen_tag": "Is this substance an allergen? Answer TRUE or FALSE.",
    "diagnostic_tag": "Is this substance a diagnostic agent? Answer TRUE or FALSE.",
    "link_verification": "Do these two names denote the same disease or drug? A combination matches only if "
                         "every component matches. Answer TRUE or FALSE.",
    "rerank": "Pick the identifier of the candidate that best matches the name, or NONE. "
              "Answer with the identifier only.",
    "propose_id": "Give the ontology identifier of this disease, confirming the given one if it is right.",
    "sufficiency": "Does the ontology label keep every critical detail of the name? Answer TRUE or FALSE.",
}

REPLY_SCHEMA = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("reply", T.StringType()),
    T.StructField("status", T.StringType()),
])


def render_requests(rows: DataFrame, task: str | Column, input_text: str | Column, model: str,
                    instructions: dict[str, str] | None = None) -> DataFrame:
    """Add instruction, request_text and request_key to each row."""
    instructions = instructions or INSTRUCTIONS
    task_col = F.lit(task) if isinstance(task, str) else task
    mapping = F.create_map(*[F.lit(x) for kv in instructions.items() for x in kv])
    instruction = F.element_at(mapping, task_col)
    text = F.col(input_text) if isinstance(input_text, str) else input_text
    key = F.sha2(F.to_json(F.array(task_col, F.lit(model), instruction, F.coalesce(text, F.lit("")))), 256)
    return rows.withColumn("task", task_col).withColumn("model", F.lit(model)).withColumn(
        "input_text", text).withColumn("request_text", F.concat_ws(" ", instruction, text)).withColumn(
        "request_key", key)


class PandasBackend:
    """Calls ``fn(pandas.DataFrame) -> pandas.DataFrame`` on batches of requests inside tasks.

    ``fn`` receives columns request_key, task, request_text, input_text and
    returns request_key, reply and status ('ok' or anything else). If a batch
    raises an exception, its requests are sent one by one, and only those that
    fail again are marked 'error'.
    """

    def __init__(self, fn, partitions: int = 10):
        self.fn = fn
        self.partitions = partitions

    def reply(self, requests: DataFrame) -> DataFrame:
        fn = self.fn

        def send(batch):
            import pandas as pd
            try:
                yield fn(batch)[["request_key", "reply", "status"]]
            except Exception:
                if len(batch) > 1:
                    for at in range(len(batch)):
                        yield from send(batch.iloc[at: at + 1].reset_index(drop=True))
                else:
                    yield pd.DataFrame({"request_key": batch["request_key"], "reply": None, "status": "error"})

        def run(batches):
            for batch in batches:
                yield from send(batch)

        ship_code(requests.sparkSession)
        cols = requests.select("request_key", "task", "request_text", "input_text")
        return cols.repartition(self.partitions, "request_key").mapInPandas(run, REPLY_SCHEMA)


# Name fragments the offline rule treats as allergen extracts and diagnostic agents.
ALLERGEN_WORDS = ["POLLEN", "EXTRACT", "ALLERGENIC", "DANDER", "VENOM"]
DIAGNOSTIC_WORDS = ["CONTRAST", "TUBERCULIN", "TECHNETIUM", "GADO", "FLUDEOXYGLUCOSE", "INDOCYANINE"]


class OfflineBackend:
    """Deterministic stand-in replies, computed with Spark expressions and joins.

    List tasks list the longest synonym matches of the passage; tag tasks
    look for name fragments; verification and sufficiency compare token sets;
    re-ranking takes the best candidate if its score is at least 0.5, or with ``by_label`` the one
    whose label is most like the name.
    """

    def __init__(self, synonyms: DataFrame, threshold: float = 0.5, by_label: bool = False):
        self.synonyms = synonyms
        self.threshold = threshold
        self.by_label = by_label

    def _lists(self, requests: DataFrame) -> DataFrame:
        vocab = synonym_vocabulary(self.synonyms)
        lists = requests.where(F.col("task").isin("indication_list", "contraindication_list"))
        found = longest_matches(lists.where(F.col("task") == "indication_list"), ["request_key"], vocab,
                                text_col="input_text").unionByName(
            longest_matches(lists.where(F.col("task") == "contraindication_list"), ["request_key"], vocab,
                            text_col="input_text", exclude_tokens=ALLERGY_TOKENS))
        joined = found.groupBy("request_key").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("item_no", "disease_name"))),
                                     lambda x: x["disease_name"]), "|").alias("reply"))
        return lists.select("request_key").join(joined, "request_key", "left").select(
            "request_key", F.coalesce("reply", F.lit("None")).alias("reply"))

    def _context(self, requests: DataFrame) -> DataFrame:
        vocab = synonym_vocabulary(self.synonyms)
        ctx = requests.where(F.col("task") == "indication_context")
        found = longest_matches(ctx, ["request_key"], vocab, text_col="input_text")
        text = F.lower(F.col("input_text"))
        patient = (F.when(text.contains("pediatric"), "pediatric").when(text.contains("adult"), "adult")
                   .otherwise("not_specified"))
        stage = F.when(text.contains("refractory") | text.contains("previously"), "late_stage")
        entries = found.join(ctx.select("request_key", "input_text", "drug_name"), "request_key").select(
            "request_key", "item_no",
            F.struct(
                F.col("drug_name").alias("drug"), F.col("disease_name").alias("disease"),
                F.filter(F.array(
                    F.create_map(F.lit("patient_type"), patient),
                    F.when(stage.isNotNull(), F.create_map(F.lit("stage"), stage)),
                ), lambda m: m.isNotNull()).alias("context"),
            ).alias("e"))
        ordered = F.array_sort(F.collect_list(F.struct("item_no", F.to_json("e").alias("j"))))
        replies = entries.groupBy("request_key").agg(
            F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda x: x["j"]), ", "), F.lit("]"))
            .alias("reply"))
        return ctx.select("request_key").join(replies, "request_key", "left").select(
            "request_key", F.coalesce("reply", F.lit("[]")).alias("reply"))

    def _tags(self, requests: DataFrame) -> DataFrame:
        name = F.upper(F.col("input_text"))

        def any_word(words):
            return reduce(lambda a, b: a | b, [name.contains(w) for w in words])
        tagged = requests.where(F.col("task").isin("allergen_tag", "diagnostic_tag")).select(
            "request_key",
            F.when(F.col("task") == "allergen_tag", any_word(ALLERGEN_WORDS)).otherwise(any_word(DIAGNOSTIC_WORDS))
            .alias("hit"))
        return tagged.select("request_key", F.when(F.col("hit"), "TRUE").otherwise("FALSE").alias("reply"))

    def _pairs(self, requests: DataFrame) -> DataFrame:
        """Verification and sufficiency: input_text is 'name\\tlabel'."""
        rows = requests.where(F.col("task").isin("link_verification", "sufficiency")).select(
            "request_key", "task", F.split("input_text", "\t").alias("p"))
        name, label = F.col("p")[0], F.try_element_at("p", F.lit(2))
        same = F.coalesce(jaccard(distinct_tokens(name), distinct_tokens(label)), F.lit(0.0)) >= F.lit(self.threshold)
        kept = F.size(F.array_except(tokens(name), tokens(label))) == 0
        verdict = F.when(F.col("task") == "link_verification", same).otherwise(kept)
        return rows.select("request_key", F.when(verdict, "TRUE").otherwise("FALSE").alias("reply"))

    def _choices(self, requests: DataFrame) -> DataFrame:
        """Re-rank: input_text is 'name\\n1: id (label) [score]...'; pick the first line scoring enough."""
        rows = requests.where(F.col("task").isin("rerank", "propose_id"))
        first = F.regexp_extract("input_text", r"\n1: (\S+) .*\[([0-9.]+)\]", 1)
        score = F.regexp_extract("input_text", r"\n1: (\S+) .*\[([0-9.]+)\]", 2)
        ok = (first != "") & F.coalesce(score.try_cast("double") >= F.lit(self.threshold), F.lit(False))
        proposed = F.regexp_extract("input_text", r"\t(\S+)$", 1)
        if self.by_label:
            lines = F.split("input_text", "\n")
            line = r"^\d+: (\S+) \((.*)\) \[[0-9.]+\]$"
            # The texts are short and the comparisons long, so requests are spread over tasks by number, not by size.
            rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))).select(
                "*", distinct_tokens(lines[0]).alias("name"), F.transform(
                    F.slice(lines, F.lit(2), F.size(lines)), lambda x: F.struct(
                        distinct_tokens(F.regexp_extract(x, line, 2)).alias("label"), F.regexp_extract(x, line, 1).alias("id"))).alias("options"))
            # Each column is used more than once, so that it is computed once for a request.
            rows = rows.withColumn("best", F.array_max(F.transform("options", lambda x, i: F.struct(
                jaccard(F.col("name"), x["label"]).alias("score"), (-i).alias("place"), x["id"].alias("id")))))
            first, ok = F.col("best.id"), F.coalesce(F.col("best.score") >= F.lit(self.threshold), F.lit(False))
        reply = F.when(F.col("task") == "propose_id",
                       F.when(proposed != "", proposed).otherwise("NONE")).otherwise(
            F.when(ok, first).otherwise("NONE"))
        return rows.select("request_key", reply.alias("reply"))

    def reply(self, requests: DataFrame) -> DataFrame:
        if "drug_name" not in requests.columns:
            requests = requests.withColumn("drug_name", F.lit(None).cast("string"))
        rules = {self._lists: ("indication_list", "contraindication_list"), self._context: ("indication_context",),
                 self._tags: ("allergen_tag", "diagnostic_tag"), self._pairs: ("link_verification", "sufficiency"),
                 self._choices: ("rerank", "propose_id")}
        # A rule without requests would still prepare all synonyms.
        asked = {r.task for r in requests.select("task").distinct().collect()}
        parts = [rule(requests) for rule, tasks in rules.items() if asked.intersection(tasks)] or [self._tags(requests)]
        return reduce(DataFrame.unionByName, parts).withColumn("status", F.lit("ok"))


def context_input(mentions: DataFrame, passages: DataFrame) -> DataFrame:
    """``passages`` (source, passage_key, text) with ``input_text``: a JSON object of the pairs found there and the text.

    The pairs are part of the request, so equal texts with other drugs are asked for apart.
    """
    key = ["source", "passage_key"]
    pairs = mentions.groupBy(*key).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("item_no", "drug_name", "disease_name"))),
        lambda m: F.struct(m["drug_name"].alias("drug"), m["disease_name"].alias("disease"))).alias("pairs"))
    return passages.join(pairs, key).withColumn("input_text", F.to_json(F.struct("pairs", F.col("text").alias("passage")))).drop("pairs")


class PatientGroupBackend:
    """Stand-in for context requests: per pair of the request, the patient groups that its passage names."""

    GROUPS = {"adult": ("adult", "adults"), "pediatric": ("pediatric", "children"), "pregnant": ("pregnant",)}

    def reply(self, requests: DataFrame) -> DataFrame:
        asked = requests.select("request_key", F.from_json(
            "input_text", "pairs array<struct<drug:string,disease:string>>, passage string").alias("asked"))
        words = tokens("asked.passage")
        groups = F.filter(F.array(*[F.when(F.arrays_overlap(words, F.array(*map(F.lit, names))), F.create_map(F.lit("patient_type"), F.lit(group)))
                                    for group, names in self.GROUPS.items()]), lambda g: g.isNotNull())
        answered = asked.select("request_key", "asked.pairs", groups.alias("context"))
        entries = F.transform("pairs", lambda p: F.struct(p["drug"].alias("drug"), p["disease"].alias("disease"), F.col("context").alias("context")))
        return answered.select("request_key", F.to_json(entries).alias("reply"), F.lit("ok").alias("status"))


def subject_key() -> Column:
    """A hash of task, source and subject, spread evenly over 64 hexadecimal digits."""
    return F.sha2(F.to_json(F.struct("task", "source", "subject")), 256)


class ReplayBackend:
    """Answers from a log of earlier replies: the k-th attempt at a request gets its k-th reply.

    Requests carry ``attempt``, task, source and subject, and ``subject_key`` as their request_key. Replies
    follow the time of their request; a reply delivered twice counts once. Without a k-th reply the attempt
    gets no answer. The log is numbered once and kept in the order of its keys, so requests with
    neighbouring keys read only their part of it.
    """

    def __init__(self, log: DataFrame):
        self.rows = log

    @cached_property
    def log(self) -> DataFrame:
        key = ["task", "source", "subject"]
        order = Window.partitionBy(*key).orderBy("requested_at", "reply_id")
        numbered = self.rows.dropDuplicates(["reply_id"]).select(
            *key, F.row_number().over(order).alias("attempt"), "reply", "status", subject_key().alias("log_key"))
        target = Workspace(self.rows.sparkSession).path("numbered_replies")
        numbered.repartitionByRange("log_key").sortWithinPartitions("log_key").write.option("maxRecordsPerFile", 50_000).parquet(target)
        return self.rows.sparkSession.read.parquet(target)

    def reply(self, requests: DataFrame) -> DataFrame:
        asked = requests.select("request_key", "task", "source", "subject", "attempt")
        first, last = asked.agg(F.min("request_key"), F.max("request_key")).first()
        near = self.log.where(F.col("log_key").between(F.lit(first), F.lit(last)))
        return asked.join(near, ["task", "source", "subject", "attempt"]).select("request_key", "reply", "status")


def stored_replies(spark, store: str) -> DataFrame:
    """The reply store: one row per request key (the first reply stored for it).

    A store that does not exist yet is empty; any other error in reading it is raised.
    """
    try:
        rows = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "request_key string, reply string, stored_at timestamp")
    return rows.groupBy("request_key").agg(F.min_by("reply", "stored_at").alias("reply"),
                                           F.min("stored_at").alias("stored_at"))


def enrich(requests: DataFrame, store: str, backend) -> DataFrame:
    """Reply to every request, sending only keys without a stored reply; returns requests with replies."""
    spark = requests.sparkSession
    done = stored_replies(spark, store).select("request_key")
    todo = requests.dropDuplicates(["request_key"]).join(done, "request_key", "left_anti")
    todo = todo.select("request_key", "task", "request_text", "input_text",
                       *[c for c in ("drug_name",) if c in requests.columns])
    replies = backend.reply(todo)
    ok = replies.where(F.col("status") == "ok").select("request_key", "reply",
                                                      F.current_timestamp().alias("stored_at"))
    ok.write.mode("append").parquet(store)
    return requests.join(stored_replies(spark, store), "request_key", "left")
