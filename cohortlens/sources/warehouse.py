"""Stored tables and views in the session catalog."""

from __future__ import annotations

import hashlib
import re
import uuid

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def catalog_name(name: str) -> str:
    """The catalog identifier used for a caller's table or view name.

    Spark's session catalog accepts only letters, digits and ``_``; any
    other name is stored under its ASCII-safe form plus a short digest of
    the original, so distinct names never collide and the mapping is stable.
    """
    if re.fullmatch(r"[A-Za-z0-9_]+", name):
        return name
    safe = re.sub(r"[^A-Za-z0-9_]", "_", name)
    return f"{safe}_{hashlib.md5(name.encode('utf-8')).hexdigest()[:8]}"


def quote_identifier(name: str) -> str:
    """Back-quote one identifier part, doubling any back-quote inside it."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str, database: str | None = None) -> str:
    """Quoted, catalog-safe ``database.table`` for a caller's names."""
    return (quote_identifier(database) + "." if database else "") + quote_identifier(catalog_name(name))


def publish_table(df: DataFrame, name: str, *, database: str | None = None,
                  bucket_by: str | Sequence[str] | None = None, buckets: int | None = None,
                  sort_by: Sequence[str] | None = None,
                  views: Mapping[str, str] | None = None) -> DataFrame:
    """Replace the table ``name`` with the rows of ``df`` and return a one-row preview.

    The write is an overwrite, so reruns leave the same table whether or not it
    existed.  With ``bucket_by`` the rows are hash-clustered into ``buckets``
    files per key and sorted within each by ``sort_by`` (default: the bucket
    key), so later joins and windows on that key need no shuffle.  ``views``
    maps view names to SELECT text over the table (written ``{table}``); each
    is dropped and recreated so it reads the new rows.
    """
    spark = df.sparkSession
    qualified = quote_table_name(name, database)
    writer = df.write.mode("overwrite").format("parquet")
    if bucket_by:
        keys = [bucket_by] if isinstance(bucket_by, str) else list(bucket_by)
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Same hash as the bucket id, so each task writes exactly one bucket file.
        writer = df.repartition(n, *keys).write.mode("overwrite").format("parquet")
        writer = writer.bucketBy(n, keys[0], *keys[1:])
        order = list(sort_by) if sort_by else keys
        writer = writer.sortBy(order[0], *order[1:])
    elif sort_by:
        df = df.sortWithinPartitions(*sort_by)
        writer = df.write.mode("overwrite").format("parquet")
    _save_replacing(writer, name, database, spark)
    for view_name, select_sql in (views or {}).items():
        view = quote_table_name(view_name, database)
        spark.sql(f"DROP VIEW IF EXISTS {view}")
        spark.sql(f"CREATE VIEW {view} AS " + select_sql.format(table=qualified))
    return spark.table(qualified).limit(1)


def _save_replacing(writer, name: str, database: str | None, spark: SparkSession) -> None:
    """Write the new rows as a table of their own, then give it the old one's name and drop the old one.

    Until all rows are written the old table and its views read as before, also
    when the write fails.  The catalog manages the files, so those of the old
    rows go with their table.
    """
    db = database or spark.catalog.currentDatabase()
    tag = uuid.uuid4().hex[:12]
    final = ".".join(map(quote_identifier, (db, catalog_name(name))))
    fresh, old = (".".join(map(quote_identifier, (db, f"{catalog_name(name)}_{part}{tag}".lower()))) for part in ("", "old_"))
    exists = spark.catalog.tableExists(final)
    managed = exists and spark.catalog.getTable(final).tableType == "MANAGED"
    if not managed and _has_folder(spark, db, catalog_name(name)):
        # Files of a catalog that is gone lie where the table belongs; they are not ours to remove.
        root = spark.catalog.getDatabase(db).locationUri.rstrip("/")
        writer = writer.option("path", f"{root}/{catalog_name(name)}_{tag}".lower())
    writer.saveAsTable(fresh)
    if exists:
        spark.sql(f"ALTER TABLE {final} RENAME TO {old}")
    try:
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {final}")
    except Exception:
        if exists:
            spark.sql(f"ALTER TABLE {old} RENAME TO {final}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {old}")


def _has_folder(spark: SparkSession, database: str, table: str) -> bool:
    """Whether something lies in the folder that the catalog would give a new table."""
    place = spark._jvm.org.apache.hadoop.fs.Path(f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table.lower()}")
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def drop_table(spark: SparkSession, name: str, database: str | None = None) -> None:
    """Drop a staging table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(name, database)}")
