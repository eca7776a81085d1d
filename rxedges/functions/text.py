"""Column functions for names, list replies and passage text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reply marker the extraction step writes when a model call failed.
EXTRACTION_ERROR = "LLM EXTRACTION ERROR"

# List items dropped after splitting a reply, compared exactly (untrimmed).
STOP_ITEMS = ["LLM EXTRACTION ERROR", "None ", "None", "", "none", "ERROR"]

# Spark's trim removes spaces only; these strip Unicode white space like Python's str.strip.
_LEADING_TRAILING_WS = r"(?U)^\s+|\s+$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), _LEADING_TRAILING_WS, "")


def collapse_ws(c: Column | str) -> Column:
    """Collapse runs of Unicode white space to one space and trim."""
    return strip_ws(F.regexp_replace(col(c), r"(?U)\s+", " "))


def clean_item(c: Column | str) -> Column:
    """Lower-case and delete every character but ASCII letters, digits and space.

    Not trimmed: ``' None'`` becomes ``' none'``.
    """
    return F.regexp_replace(F.lower(col(c)), "[^a-z0-9 ]", "")


def normal_form(c: Column | str) -> Column:
    """``clean_item``, then collapse runs of spaces and trim."""
    return F.trim(F.regexp_replace(clean_item(c), " +", " "))


def tokens(c: Column | str) -> Column:
    """Space-separated tokens of the normal form; empty array for an empty form."""
    nf = normal_form(c)
    return F.when(nf == "", F.array().cast("array<string>")).otherwise(F.split(nf, " "))


def distinct_tokens(c: Column | str) -> Column:
    return F.array_distinct(tokens(c))


def jaccard(a: Column, b: Column) -> Column:
    """Shared distinct tokens over the union; 0 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(
        F.size(F.array_intersect(a, b)).cast("double") / union.cast("double")
    )


def is_missing_reply(reply: Column | str) -> Column:
    """A reply that yields no list items: the error marker, or ``None`` once stripped."""
    r = col(reply)
    return r.isNull() | (r == EXTRACTION_ERROR) | (strip_ws(r) == "None")


def file_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col(path), r"([^/]*)$", 1)


def folder_name(path: Column | str) -> Column:
    """Text before the last '/'; empty when there is none."""
    return F.regexp_extract(col(path), r"^(.*)/[^/]*$", 1)


def strip_markup(c: Column | str) -> Column:
    """Replace each tag with a space and collapse Unicode white space; entities stay escaped."""
    return collapse_ws(F.regexp_replace(col(c), "<[^>]*>", " "))


def pair_key(drug: Column | str, disease: Column | str) -> Column:
    """``drug|disease``; null when either end is null (unlike concat_ws, which skips nulls)."""
    return F.concat(col(drug), F.lit("|"), col(disease))


def split_pair_key(key: Column | str) -> tuple[Column, Column]:
    """The drug and disease of a pair key built by ``pair_key``."""
    return F.split_part(col(key), F.lit("|"), F.lit(1)), F.split_part(col(key), F.lit("|"), F.lit(2))


def bracket_list(values: Column | str) -> Column:
    """An array rendered as ``[a, b]`` (nulls left out)."""
    return F.concat(F.lit("["), F.array_join(col(values), ", "), F.lit("]"))


def numbered_candidates(candidates: Column | str) -> Column:
    """Candidates (array of rank, curie, label, score) as ``n: id (label) [score]`` lines."""
    return F.array_join(F.transform(col(candidates), lambda x: F.format_string(
        "%d: %s (%s) [%.3f]", x["rank"], x["curie"], F.coalesce(x["label"], F.lit("")), x["score"])), "\n")
