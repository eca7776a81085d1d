"""The text-model reply log: current replies, requests still pending, health.

``model_replies`` is an append-only log. Retries add rows for the same task
and subject, a delivery can repeat a row with the same ``reply_id``, and rows
arrive late. The current reply of a (task, source, subject) is its latest
successful reply by request time, then reply id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxedges.functions.text import EXTRACTION_ERROR, strip_ws
from rxedges.operators.intake import CONTRAINDICATION, INDICATION
from rxedges.session import Workspace

REPLY_KEY = ["task", "source", "subject"]
CURRENT_COLUMNS = ["task", "source", "subject", "drug_name", "reply", "model", "requested_at", "reply_id"]

LIST_TASKS = {"indication_list": INDICATION, "contraindication_list": CONTRAINDICATION}
TAG_TASKS = ("allergen_tag", "diagnostic_tag")


def recency() -> Column:
    """Order of replies within a key: request time, then reply id."""
    return F.struct("requested_at", "reply_id")


def current_replies(replies: DataFrame) -> DataFrame:
    """One row per (task, source, subject): its latest successful reply.

    Repeated deliveries carry the same reply_id and identical content, so the
    max-by aggregate picks the same value whichever copy it sees; no separate
    de-duplication shuffle is needed. The aggregate is partial, so a hot key
    is combined map-side before the shuffle.
    """
    ok = replies.where((F.col("status") == "ok") & F.col("reply").isNotNull())
    best = ok.groupBy(*REPLY_KEY).agg(
        F.max_by(F.struct("drug_name", "reply", "model", "requested_at", "reply_id"), recency()).alias("r")
    )
    return best.select(*REPLY_KEY, "r.drug_name", "r.reply", "r.model", "r.requested_at", "r.reply_id")


def quarantine_failed(replies: DataFrame) -> DataFrame:
    """Every log row with ``rejected`` set when its reply is the extraction error marker."""
    return replies.withColumn("rejected", F.coalesce(F.col("reply") == EXTRACTION_ERROR, F.lit(False)))


def reply_health(replies: DataFrame) -> DataFrame:
    """Per task and model: rows, distinct replies, outcomes, requests, retries, redeliveries."""
    per_reply = replies.groupBy("task", "model", "source", "subject", "reply_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("status").alias("status")
    )
    per_request = per_reply.groupBy("task", "model", "source", "subject").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("replies"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "error").alias("error"),
        F.count_if(F.col("status") == "timeout").alias("timeout"),
    )
    return per_request.groupBy("task", "model").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("replies").cast("bigint").alias("replies"),
        F.sum("ok").cast("bigint").alias("ok"),
        F.sum("error").cast("bigint").alias("error"),
        F.sum("timeout").cast("bigint").alias("timeout"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("replies") >= 2).alias("retried"),
    ).withColumn("redelivered", F.col("rows") - F.col("replies"))


def reply_latency_quantiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 95th and 99th percentile latency (seconds) per task."""
    ok = (
        replies.where((F.col("status") == "ok") & F.col("received_at").isNotNull())
        .select("task", "reply_id", "requested_at", "received_at")
        .dropDuplicates(["task", "reply_id"])
        .select(
            "task",
            ((F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)).alias("latency"),
        )
    )
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("task").agg(F.count(F.lit(1)).alias("replies"), q.alias("q")).select(
        "task", "replies", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def required_requests(corpus: DataFrame) -> DataFrame:
    """Every (task, source, subject) the enrichment needs a reply for."""
    lists = corpus.where(
        (F.col("polarity") == INDICATION) | ((F.col("polarity") == CONTRAINDICATION) & (F.col("source") == "FDA"))
    ).select(
        F.when(F.col("polarity") == INDICATION, "indication_list").otherwise("contraindication_list").alias("task"),
        "source", F.col("passage_key").alias("subject"), "drug_name",
    )
    names = corpus.where(F.col("source") == "FDA").select("drug_name").distinct()
    tags = names.select(
        F.explode(F.array(*[F.lit(t) for t in TAG_TASKS])).alias("task"),
        F.lit("FDA").alias("source"), F.col("drug_name").alias("subject"), "drug_name",
    )
    return lists.unionByName(tags)


def pending_requests(corpus: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests with no current reply, with attempts so far and the last status."""
    needed = required_requests(corpus)
    current = current_replies(replies).select(*REPLY_KEY)
    history = replies.groupBy(*REPLY_KEY).agg(
        F.countDistinct("reply_id").alias("attempts"),
        F.max_by("status", recency()).alias("last_status"),
    )
    return (
        needed.join(current, REPLY_KEY, "left_anti")
        .join(history, REPLY_KEY, "left")
        .select(*REPLY_KEY, "drug_name", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")
    )


def parse_tag(reply: Column | str) -> Column:
    """TRUE/FALSE in any case and padding to a boolean; anything else null."""
    r = F.upper(strip_ws(reply))
    return F.when(r == "TRUE", True).when(r == "FALSE", False)


def tag_table(current: DataFrame) -> DataFrame:
    """drug_name -> is_allergen, is_diagnostic_agent from current tag replies."""
    tags = current.where(F.col("task").isin(*TAG_TASKS) & (F.col("source") == "FDA"))
    return tags.groupBy(F.col("subject").alias("drug_name")).agg(
        F.max(F.when(F.col("task") == "allergen_tag", parse_tag("reply"))).alias("is_allergen"),
        F.max(F.when(F.col("task") == "diagnostic_tag", parse_tag("reply"))).alias("is_diagnostic_agent"),
    )


def ingredient_tags(corpus: DataFrame, current: DataFrame) -> DataFrame:
    """Every FDA ingredient set with its allergen and diagnostic-agent tags (nulls kept)."""
    names = corpus.where(F.col("source") == "FDA").select("drug_name").distinct()
    return names.join(tag_table(current), "drug_name", "left").select(
        "drug_name", "is_allergen", "is_diagnostic_agent"
    )


def explode_bracket_list(current: DataFrame) -> DataFrame:
    """Bracketed, quoted list replies to upper-cased items (older list builders)."""
    bracketed = current.where(
        F.col("task").isin(*LIST_TASKS) & strip_ws("reply").startswith("[")
    )
    items = bracketed.select(
        "task", "source", "subject",
        F.posexplode(F.split(F.translate("reply", "[]'", ""), ",", -1)).alias("pos", "raw"),
    )
    cleaned = F.replace(F.upper(strip_ws("raw")), F.lit(" (PREVENTATIVE)"), F.lit(""))
    return items.select(
        "task", "source", "subject", (F.col("pos") + 1).cast("int").alias("item_no"), cleaned.alias("item")
    ).where(F.col("item") != "NONE")


_CONTEXT_SCHEMA = "array<struct<drug:string,disease:string,context:array<map<string,string>>>>"


def unfence(reply: Column | str) -> Column:
    """Strip white space, a leading ``` line and a trailing ```, then white space again."""
    s = strip_ws(reply)
    s = F.regexp_replace(s, r"^```[^\n]*(\n|$)", "")
    s = F.regexp_replace(s, r"```$", "")
    return strip_ws(s)


def indication_context(current: DataFrame) -> DataFrame:
    """Model JSON context per drug-disease pair, unpacked into key-value rows."""
    ctx = current.where(F.col("task") == "indication_context").select(
        "subject", unfence("reply").alias("body")
    )
    # The array is read as the only value of an object, so that text after it makes the reply unreadable.
    parsed = ctx.select(
        "subject",
        F.when(F.col("body").startswith("["), F.from_json(
            F.concat(F.lit('{"entries": '), "body", F.lit("}")), f"entries {_CONTEXT_SCHEMA}, damaged string",
            {"columnNameOfCorruptRecord": "damaged"})).alias("reply"),
    ).select("subject", F.when(F.col("reply.damaged").isNull(), F.col("reply.entries")).alias("entries"))
    unparsed = parsed.where(F.col("entries").isNull()).select(
        "subject", F.lit("unparsed").alias("status"),
        F.lit(None).cast("int").alias("entry_no"), F.lit(None).cast("string").alias("drug"),
        F.lit(None).cast("string").alias("disease"), F.lit(None).cast("int").alias("context_no"),
        F.lit(None).cast("string").alias("context_key"), F.lit(None).cast("string").alias("context_value"),
    )
    entries = parsed.where(F.col("entries").isNotNull()).select(
        "subject", F.posexplode("entries").alias("e_pos", "e")
    )
    contexts = entries.select(
        "subject", (F.col("e_pos") + 1).cast("int").alias("entry_no"),
        F.col("e.drug").alias("drug"), F.col("e.disease").alias("disease"),
        F.posexplode_outer("e.context").alias("c_pos", "c"),
    )
    null_pair = F.array(F.struct(F.lit(None).cast("string").alias("key"),
                                 F.lit(None).cast("string").alias("value")))
    pairs = contexts.select(
        "subject", "entry_no", "drug", "disease",
        (F.col("c_pos") + 1).cast("int").alias("context_no"),
        F.explode(F.when(F.col("c").isNull(), null_pair).otherwise(F.map_entries("c"))).alias("kv"),
    )
    ok = pairs.select(
        "subject", F.lit("ok").alias("status"), "entry_no", "drug", "disease",
        F.when(F.col("kv.key").isNotNull(), F.col("context_no")).alias("context_no"),
        F.col("kv.key").alias("context_key"), F.col("kv.value").alias("context_value"),
    )
    return unparsed.unionByName(ok)


def stated_contexts(current: DataFrame) -> DataFrame:
    """(source, subject, disease, context_key, context_value) from context replies, whatever the case of field names."""
    body = unfence("reply")
    parsed = current.where((F.col("task") == "indication_context") & body.startswith("[")).select(
        "source", "subject", F.from_json(
            F.concat(F.lit('{"entries": '), body, F.lit("}")), "entries array<map<string,string>>, damaged string",
            {"columnNameOfCorruptRecord": "damaged"}).alias("reply"))
    entries = parsed.where("reply.damaged is null").select("source", "subject", F.explode("reply.entries").alias("entry"))

    def field(name: str) -> Column:
        return F.get(F.filter(F.map_entries("entry"), lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]

    objects = entries.select("source", "subject", field("disease").alias("disease"), F.explode(
        F.from_json(field("context"), "array<map<string,string>>")).alias("c"))
    return objects.select("source", "subject", "disease", F.explode("c").alias("context_key", "context_value"))


# SQL over the input tables stating the same results, used to test the jobs above.
CURRENT_REPLIES_SQL = """
SELECT task, source, subject, drug_name, reply, model, requested_at, reply_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY task, source, subject
                               ORDER BY requested_at DESC, reply_id DESC) AS rn
  FROM model_replies WHERE status = 'ok' AND reply IS NOT NULL
) WHERE rn = 1
"""

FAILED_REPLY_QUARANTINE_SQL = """
SELECT reply_id, task, source, subject, drug_name, reply, status, model, requested_at, received_at,
       coalesce(reply = 'LLM EXTRACTION ERROR', false) AS rejected
FROM model_replies
"""

REPLY_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT reply_id, task, model, source, subject, status FROM model_replies),
rows_ AS (SELECT task, model, count(*) AS rows FROM model_replies GROUP BY task, model),
per_req AS (SELECT task, model, source, subject, count(*) AS n FROM r GROUP BY ALL)
SELECT r.task, r.model, any_value(rows_.rows) AS rows, count(*) AS replies,
       count(*) FILTER (WHERE status = 'ok') AS ok, count(*) FILTER (WHERE status = 'error') AS error,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       (SELECT count(*) FROM per_req p WHERE p.task = r.task AND p.model = r.model) AS requests,
       (SELECT count(*) FROM per_req p WHERE p.task = r.task AND p.model = r.model AND n >= 2) AS retried,
       any_value(rows_.rows) - count(*) AS redelivered
FROM r JOIN rows_ USING (task, model)
GROUP BY r.task, r.model
"""

EXPLODE_BRACKET_LIST_SQL = """
WITH cur AS (
  SELECT task, source, subject, reply FROM (
    SELECT *, row_number() OVER (PARTITION BY task, source, subject
                                 ORDER BY requested_at DESC, reply_id DESC) AS rn
    FROM model_replies WHERE status = 'ok' AND reply IS NOT NULL) WHERE rn = 1
), items AS (
  SELECT task, source, subject,
         unnest(string_split(translate(reply, '[]''', ''), ',')) AS raw,
         generate_subscripts(string_split(translate(reply, '[]''', ''), ','), 1) AS item_no
  FROM cur
  WHERE task IN ('indication_list', 'contraindication_list')
    AND starts_with(regexp_replace(reply, '^\\s+', ''), '[')
)
SELECT task, source, subject, item_no,
       replace(upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), ' (PREVENTATIVE)', '') AS item
FROM items
WHERE replace(upper(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), ' (PREVENTATIVE)', '') <> 'NONE'
"""


def reply_coverage(corpus: DataFrame, current: DataFrame) -> DataFrame:
    """Per source and list task: passages, how many have a current reply, and from which models."""
    needed = required_requests(corpus).where(F.col("task").isin(*LIST_TASKS))
    joined = needed.join(current.select(*REPLY_KEY, "model"), REPLY_KEY, "left")
    return joined.groupBy("source", "task").agg(
        F.count(F.lit(1)).alias("passages"),
        F.count_if(F.col("model").isNotNull()).alias("replied"),
        F.count_if(F.col("model").isNull()).alias("pending"),
        F.array_sort(F.collect_set("model")).alias("models"),
    )


def _json_type(value: str) -> Column:
    """The JSON type of a variant value; 'unparsed' without one."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.isNull(), "unparsed").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "VOID", "null")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number"))


def reply_fields(current: DataFrame, ws: Workspace) -> DataFrame:
    """(model, path, type, replies, values): every field of the JSON context replies, whatever their shape.

    Paths are like ``$[].context[].stage``. Replies that aren't valid JSON count under the path '' as
    'unparsed'. Values are variants, so no schema decides what is seen; each level of nesting is one written pass.
    """
    body = unfence("reply")
    # The parser ignores text after a complete value. Within both an object and an array, such text is an error.
    whole = F.expr("try_parse_json(concat('{\"reply\": ', body, '}'))")
    alone = F.expr("try_parse_json(concat('[', body, ']'))")
    replies = current.where(F.col("task") == "indication_context").select("model", "source", "subject", body.alias("body"))
    parsed = replies.select("model", "source", "subject", F.when(alone.isNotNull(), F.variant_get(whole, "$.reply", "variant")).alias("value"))
    level = ws.write(parsed.withColumn("path", F.when(F.col("value").isNull(), "").otherwise("$")), "reply_values_0")
    found, depth = [], 0
    while not level.isEmpty():
        found.append(level.select("model", "source", "subject", "path", _json_type("value").alias("type")))
        depth += 1
        inner = level.where("value is not null").lateralJoin(
            level.sparkSession.tvf.variant_explode(F.col("value").outer()).select(F.col("key").alias("name"), F.col("value").alias("inner")))
        path = F.when(F.col("name").isNull(), F.concat("path", F.lit("[]"))).otherwise(F.concat("path", F.lit("."), "name"))
        level = ws.write(inner.select("model", "source", "subject", F.col("inner").alias("value"), path.alias("path")), f"reply_values_{depth}")
    if not found:
        found = [level.select("model", "source", "subject", "path", F.lit("").alias("type"))]
    return reduce(DataFrame.unionByName, found).groupBy("model", "path", "type").agg(
        F.count_distinct("source", "subject").alias("replies"), F.count("*").alias("values"))
