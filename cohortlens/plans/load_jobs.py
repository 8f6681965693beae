"""Load jobs: a CSV file or spreadsheet workbooks to a typed, cleaned, stored table.

Command line::

    python -m cohortlens.plans.load_jobs PATH TABLE [--schema DDL | --uploads]

Only ``.csv`` and ``.xlsx`` inputs are accepted; with ``--uploads`` PATH is a
folder that holds any number of both.  The stored table is
replaced on every run, and one row is read back as a check.
"""

from __future__ import annotations

import argparse
import functools
import logging

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.loading import conform_types, sanitize_values, unite_loads
from cohortlens.session import build_session
from cohortlens.sources.csv import MISSING_WORDS, check_suffix, infer_text_types, ingest_csv, read_csv_text
from cohortlens.sources.tables import TableSet
from cohortlens.sources.warehouse import publish_table, quote_table_name
from cohortlens.sources.workbooks import ingest_workbooks

log = logging.getLogger(__name__)


def load_file_to_table(spark: SparkSession, path: str, table: str, schema: str | None = None,
                       bucket_by: str | None = None) -> DataFrame:
    """Read ``path`` (CSV, or workbooks, whose ``schema`` is read from their cells unless given), conform and clean it, store as ``table``.

    Returns the whole stored table; the one-row preview is logged.
    """
    suffix = check_suffix(path)
    if suffix == ".csv":
        rows = ingest_csv(spark, path)
    else:
        rows = ingest_workbooks(spark, path, schema)
    return _store(conform_types(rows), path, table, bucket_by)


def load_uploads_to_table(spark: SparkSession, folder: str, table: str, bucket_by: str | None = None) -> DataFrame:
    """Load all CSV files and workbooks of ``folder`` into one table, with types read from both.

    ``NA`` and ``NULL`` are missing values in numeric and boolean CSV columns.
    Returns the whole stored table; the one-row preview is logged.
    """
    loaded = []
    if _has_files(spark, folder, "*.csv"):
        loaded.append(conform_types(infer_text_types(read_csv_text(spark, folder, files="*.csv"), MISSING_WORDS)))
    if _has_files(spark, folder, "*.xlsx"):
        loaded.append(conform_types(ingest_workbooks(spark, folder)))
    if not loaded:
        raise ValueError(f"no CSV files or workbooks in {folder!r}")
    return _store(functools.reduce(unite_loads, loaded), folder, table, bucket_by)


def _has_files(spark: SparkSession, folder: str, files: str) -> bool:
    listed = (spark.read.format("binaryFile").option("pathGlobFilter", files).option("recursiveFileLookup", True)
              .load(folder).select("path"))
    return not listed.isEmpty()


def _store(rows: DataFrame, path: str, table: str, bucket_by: str | None) -> DataFrame:
    preview = publish_table(sanitize_values(rows), table, bucket_by=bucket_by)
    log.info("loaded %s into %s; first row: %s", path, table, preview.first())
    return rows.sparkSession.table(quote_table_name(table))


def run_conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """goal_transactions mapped onto the four load types."""
    return conform_types(TableSet(spark, tables_dir).goal_transactions)


def run_sanitize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """goals with their text cleaned for a load."""
    return sanitize_values(TableSet(spark, tables_dir).goals)


def run_publish_table(spark: SparkSession, tables_dir: str, table: str = "published goals",
                      view: str = "published goals by user") -> DataFrame:
    """Replace a table with the goals rows, clustered by user, recreate a view, preview one row."""
    goals = TableSet(spark, tables_dir).goals
    return publish_table(goals, table, bucket_by="user_id", sort_by=["user_id"],
                         views={view: "SELECT user_id, count(*) AS goals FROM {table} GROUP BY user_id"})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("path")
    parser.add_argument("table")
    parser.add_argument("--schema", default=None, help="DDL schema for workbooks")
    parser.add_argument("--uploads", action="store_true", help="PATH is a folder of CSV files and workbooks")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.uploads:
        stored = load_uploads_to_table(spark, args.path, args.table)
    else:
        stored = load_file_to_table(spark, args.path, args.table, args.schema)
    stored.limit(1).show(truncate=False)


if __name__ == "__main__":
    main()
