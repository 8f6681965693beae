"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

# The white space that separates words: blank and the controls from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Capitals become small, and punctuation and controls blanks.
_PLAIN = bytes(b + 32 if 65 <= b < 91 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

# A side of a join is broadcast only when counted and found no longer than this.
BROADCAST_ROWS = 100_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so a lost executor loses none of it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows, else as it is.

    ``df`` is counted, so it should be cheap to read (a saved table).
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def utf8(text: Column | str) -> Column:
    """The UTF-8 bytes of a text; those of the empty text for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, without punctuation and ASCII case; none for null."""
    return (text or "").encode().translate(_PLAIN).split()


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a double strictly between 0 and 1."""
    return (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def private_names(df: DataFrame, *names: str) -> list[str]:
    """Column names for working columns that no column of ``df`` has."""
    tag = uuid.uuid5(uuid.NAMESPACE_OID, "\x00".join(df.columns)).hex[:8]
    return [f"_{name}_{tag}" for name in names]


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
