"""CSV sources and sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Infinity|nan|NaN)$"
_BOOLEAN = r"^(true|false|True|False|TRUE|FALSE)$"

ALLOWED_SUFFIXES = (".csv", ".xlsx")


def check_suffix(path: str) -> str:
    """Return the lower-case suffix of ``path``; only CSV files and workbooks load."""
    lower = path.lower().rstrip("/")
    for suffix in ALLOWED_SUFFIXES:
        if lower.endswith(suffix):
            return suffix
    raise ValueError(f"unsupported file type: {path!r}; expected one of {ALLOWED_SUFFIXES}")


# Words that stand for a missing value in numeric and boolean columns of hand-made files.
MISSING_WORDS = ("NA", "NULL")


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True,
                  null_value: str | None = None, files: str | None = None) -> DataFrame:
    """Every column of a headed CSV as text, exactly as written.

    Doubled quotes inside quoted fields are one quote; backslashes are plain
    characters; unquoted empty fields are null, and so is ``null_value`` if
    given; no trimming.  A record with too many or too few fields is an error.
    Quoted fields may hold line breaks; for files known to have none,
    ``multi_line=False`` lets many tasks share one file.  With ``files`` (``*.csv``)
    only such files of a folder are read, and all must have the same header.
    """
    reader = spark.read if null_value is None else spark.read.option("nullValue", null_value)
    if files is not None:
        reader = reader.option("pathGlobFilter", files).option("recursiveFileLookup", True).option("enforceSchema", False)
    return (reader
            .option("header", True)
            .option("multiLine", multi_line)
            .option("inferSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def infer_text_types(df: DataFrame, missing: Sequence[str] = ()) -> DataFrame:
    """Cast text columns that hold only integers, floats or booleans to BIGINT, DOUBLE, BOOLEAN.

    One distributed pass decides every column: a column becomes BIGINT when
    every non-null value is an integer that fits, DOUBLE when every value is
    numeric, BOOLEAN when every value is true/false; dates, timestamps,
    integers that fit no BIGINT (a DOUBLE would round them) and anything else stay text.  An all-null column stays text.
    Values in ``missing`` decide nothing and become null, except in columns that hold other text.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df
    checks = []
    for i, name in enumerate(text_cols):
        c = F.col(f"`{name}`")
        present = c.isNotNull() & ~c.isin(*missing)
        checks += [
            F.bool_and(~present | (c.rlike(_INTEGER) & c.try_cast("bigint").isNotNull())).alias(f"i{i}"),
            F.bool_and(~present | (c.rlike(_FLOAT) & ~(c.rlike(_INTEGER) & c.try_cast("bigint").isNull()))).alias(f"f{i}"),
            F.bool_and(~present | c.rlike(_BOOLEAN)).alias(f"b{i}"),
            F.count_if(present).alias(f"n{i}"),
        ]
    verdict = df.agg(*checks).collect()[0]
    out = []
    for i, name in enumerate(text_cols):
        c = F.col(f"`{name}`")
        value = F.when(~c.isin(*missing), c)
        if verdict[f"n{i}"] == 0:
            out.append(value.alias(name))
        elif verdict[f"i{i}"]:
            out.append(value.cast("bigint").alias(name))
        elif verdict[f"f{i}"]:
            out.append(value.cast("double").alias(name))
        elif verdict[f"b{i}"]:
            out.append(F.lower(value).cast("boolean").alias(name))
        else:
            out.append(c)
    by_name = dict(zip(text_cols, out))
    return df.select(*[by_name.get(f.name, F.col(f"`{f.name}`")) for f in df.schema.fields])


def ingest_csv(spark: SparkSession, path: str, multi_line: bool = True,
               null_value: str | None = None) -> DataFrame:
    """Read a headed CSV with column types inferred from the values.

    Integer, float and boolean columns are typed; every other column,
    timestamps and dates included, is kept as the exact text of the file.
    """
    check_suffix(path)
    return infer_text_types(read_csv_text(spark, path, multi_line, null_value))


def export_csv(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None) -> None:
    """Overwrite a CSV snapshot folder with a header row and no index column.

    With ``partition_by`` each value gets its own ``column=value`` subfolder.
    """
    writer = (df.write.mode("overwrite").option("header", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        writer = writer.partitionBy(*cols)
    writer.csv(path)


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a snapshot written by :func:`export_csv` back with a known schema."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .schema(schema).csv(path))
