"""Deterministic choices of rows by a hash of their id."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that models never learn from, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def drawn(row_id: str, share: Column | float) -> Column:
    """True for about ``share`` of all ids, always the same ones."""
    return F.pmod(F.xxhash64(row_id), F.lit(1_000_003)) / 1_000_003.0 < share
