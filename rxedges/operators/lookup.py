"""Stored replies of the name-lookup and normalization services, parsed into ids.

A name lookup reply is a JSON array of hits, best first, each with ``curie``
and ``label``. A normalizer reply is a JSON object keyed by the input id whose
value holds ``id.identifier`` and ``id.label``. Parsing is ``from_json`` with a
fixed schema; anything that does not parse, or parses to no hit, is marked
with a status instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.functions.text import strip_ws

_HITS = "array<struct<curie:string,label:string>>"
_NORMALIZED = "map<string,struct<id:struct<identifier:string,label:string>>>"


def parse_lookup_replies(replies: DataFrame) -> DataFrame:
    """(kind, input, body) -> input, kind, hit_id, hit_label, status.

    kind is 'lookup' (body: hit array) or 'normalize' (body: object keyed by the input id).
    status: 'ok', 'empty' (parsed, no hit) or 'error' (not parseable or wrong shape).
    """
    body = strip_ws("body")
    hits = F.when(body.startswith("["), F.from_json(body, _HITS))
    norm = F.when(body.startswith("{"), F.from_json(body, _NORMALIZED))
    first_hit = F.try_element_at(hits, F.lit(1))
    entry = F.try_element_at(norm, F.col("input"))
    hit_id = F.when(F.col("kind") == "lookup", first_hit["curie"]).otherwise(entry["id"]["identifier"])
    hit_label = F.when(F.col("kind") == "lookup", first_hit["label"]).otherwise(entry["id"]["label"])
    parsed = F.when(F.col("kind") == "lookup", hits.isNotNull()).otherwise(norm.isNotNull())
    status = (F.when(~F.coalesce(parsed, F.lit(False)), "error")
              .when(hit_id.isNull(), "empty").otherwise("ok"))
    return replies.select("input", "kind", F.when(status == "ok", hit_id).alias("hit_id"),
                          F.when(status == "ok", hit_label).alias("hit_label"), status.alias("status"))
