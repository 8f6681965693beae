"""Preparing rows for a warehouse load: four column types and cleaned text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def conform_types(df: DataFrame) -> DataFrame:
    """Map every column onto BIGINT, DOUBLE, BOOLEAN or STRING, keeping names and order.

    Integers widen to BIGINT, decimals and floats become the nearest DOUBLE,
    booleans stay, and everything else is text: timestamps print as
    ``YYYY-MM-DD HH:MM:SS`` plus the fraction without trailing zeros, dates
    as ``YYYY-MM-DD``.  Nulls stay null.
    """
    cols = []
    for f in df.schema.fields:
        c = _quoted(f.name)
        if isinstance(f.dataType, _INTEGRAL):
            cols.append(c.cast("bigint").alias(f.name))
        elif isinstance(f.dataType, _FRACTIONAL):
            cols.append(c.cast("double").alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(c.cast("timestamp_ntz").cast("string").alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def sanitize_values(df: DataFrame, null_text: str = "NULL", remove_chars: str = "/\\") -> DataFrame:
    """Clean values before a load.

    In text columns a value exactly equal to ``null_text`` becomes null and
    every character of ``remove_chars`` (slash and backslash) is removed;
    nothing else changes.  NaN in floating columns becomes null.  Other
    columns pass through.
    """
    cols = []
    for f in df.schema.fields:
        c = _quoted(f.name)
        if isinstance(f.dataType, T.StringType):
            cleaned = F.when(c == F.lit(null_text), F.lit(None).cast("string")) \
                .otherwise(F.translate(c, remove_chars, ""))
            cols.append(cleaned.alias(f.name))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            cols.append(c.alias(f.name))
    return df.select(*cols)


def unite_loads(first: DataFrame, second: DataFrame) -> DataFrame:
    """The rows of two :func:`conform_types` results under one set of column types.

    Columns are matched by name; missing ones are null.  Where the types differ,
    a side without any values takes the other's, BIGINT and DOUBLE become DOUBLE,
    and anything else is text.
    """
    types = [{f.name: f.dataType.simpleString() for f in df.schema.fields} for df in (first, second)]
    differ = [n for n in types[0] if n in types[1] and types[0][n] != types[1][n]]
    if differ:
        filled = [df.agg(*[F.count(_quoted(n)) for n in differ]).first() for df in (first, second)]
        for i, name in enumerate(differ):
            a, b = types[0][name], types[1][name]
            both = "double" if {a, b} == {"bigint", "double"} else "string"
            shared = b if not filled[0][i] else a if not filled[1][i] else both
            first, second = (df.withColumn(name, _quoted(name).cast(shared)) for df in (first, second))
    return first.unionByName(second, allowMissingColumns=True)
