"""Reading the lifecycle tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<name>.parquet`` under a root
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever the operators use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "bank_users", "fraud_flags", "account_status", "revenue_entries", "daily_metrics",
    "application_audit", "goals", "goal_transactions", "user_months", "support_calls",
    "support_messages", "agent_hours", "application_sources", "house_accounts", "account_history",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy DataFrame over ``root/name.parquet``."""
    return spark.read.parquet(table_path(root, name))


class TableSet:
    """Named access to the tables of one folder: ``TableSet(spark, root).revenue_entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
