"""Model list replies to disease mentions, one row per list item.

A list reply is a pipe-separated list in the model's own words. Items are
kept in order (``item_no`` from 1), including blanks and padding; only the
error marker and a few ``None`` spellings are dropped. Names are then cleaned
exactly as the curated lists were: lower-cased with everything but ASCII
letters, digits and space deleted, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxedges.functions.text import STOP_ITEMS, clean_item, is_missing_reply
from rxedges.operators.intake import CONTRAINDICATION, INDICATION


def explode_pipe_list(rows: DataFrame, reply_col: str = "reply") -> DataFrame:
    """One row per '|' item of each usable reply, with item_no and raw_item."""
    usable = rows.where(~is_missing_reply(reply_col))
    keep = [c for c in rows.columns if c != reply_col]
    items = usable.select(*keep, F.posexplode(F.split(F.col(reply_col), r"\|", -1)).alias("pos", "raw_item"))
    return items.where(~F.col("raw_item").isin(STOP_ITEMS)).select(
        *keep, (F.col("pos") + 1).cast("int").alias("item_no"), "raw_item"
    )


def _replied_passages(corpus: DataFrame, current: DataFrame, polarity: str, task: str,
                      with_text: bool = True) -> DataFrame:
    cols = ["source", "passage_key", "drug_name"] + (["text"] if with_text else [])
    passages = corpus.where(F.col("polarity") == polarity).select(*cols)
    replies = current.where(F.col("task") == task).select(
        "source", F.col("subject").alias("passage_key"), "reply"
    )
    return passages.join(replies, ["source", "passage_key"])


def indication_mentions(corpus: DataFrame, current: DataFrame, with_text: bool = True) -> DataFrame:
    """Disease mentions of every indication passage that has a current list reply.

    ``with_text=False`` leaves the passage text out; the list jobs fetch it per
    pair instead of carrying it on every item.
    """
    items = explode_pipe_list(_replied_passages(corpus, current, INDICATION, "indication_list", with_text))
    return items.select(
        "source", "passage_key", "item_no", "drug_name", *(["text"] if with_text else []), "raw_item",
        clean_item("raw_item").alias("disease_name"),
    )


def contraindication_mentions(corpus: DataFrame, current: DataFrame, with_text: bool = True) -> DataFrame:
    """Disease mentions of every FDA contraindication passage with a current reply."""
    fda = corpus.where(F.col("source") == "FDA")
    items = explode_pipe_list(_replied_passages(fda, current, CONTRAINDICATION, "contraindication_list", with_text))
    return items.select(
        "passage_key", "item_no", "drug_name",
        clean_item("drug_name").alias("active_ingredient"),
        *(["text"] if with_text else []), "raw_item", clean_item("raw_item").alias("disease_name"),
    )


def passage_texts(corpus: DataFrame, polarity: str) -> DataFrame:
    """(source, passage_key, text) of one polarity, for fetching text per pair."""
    return corpus.where(F.col("polarity") == polarity).select("source", "passage_key", "text")
