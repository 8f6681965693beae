"""Churn jobs over a folder of lifecycle tables.

Each ``run_*`` function reads the tables it needs from ``tables_dir`` and
returns a lazy DataFrame.  ``AS_OF`` is the default reporting date; pass
another to report as of any day (the unfinished month of that day is left
out).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.time import add_months, first_of_month
from cohortlens.operators import account_states, churn, churn_drivers, churn_revisions, churn_risk, revenue_forecast, survival
from cohortlens.sources.tables import TableSet
from cohortlens.sources.warehouse import publish_table, quote_table_name

AS_OF = dt.date(2024, 12, 15)
SCORED_ON = dt.date(2024, 10, 1)
LEDGER_TABLE = "churn_ledger"


def _deltas(t: TableSet, as_of) -> DataFrame:
    monthly = churn.monthly_revenue(t.revenue_entries, as_of)
    closures = churn.closed_accounts(t.account_status)
    return churn.revenue_deltas(churn.rolling_revenue(monthly, closures))


def run_closed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.closed_accounts(TableSet(spark, tables_dir).account_status)


def run_monthly_revenue(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.monthly_revenue(TableSet(spark, tables_dir).revenue_entries, as_of)


def run_rolling_revenue(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return churn.rolling_revenue(churn.monthly_revenue(t.revenue_entries, as_of),
                                 churn.closed_accounts(t.account_status))


def run_revenue_deltas(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return _deltas(TableSet(spark, tables_dir), as_of)


def run_revenue_movement(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.revenue_movement(_deltas(TableSet(spark, tables_dir), as_of))


def run_lifecycle_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.lifecycle_status(_deltas(TableSet(spark, tables_dir), as_of))


def store_ledger(ledger: DataFrame, table: str = LEDGER_TABLE, buckets: int | None = None) -> DataFrame:
    """Replace the stored ledger, clustered by user and sorted by user and month."""
    publish_table(ledger, table, bucket_by="user_id", buckets=buckets,
                  sort_by=["user_id", "month"])
    return ledger.sparkSession.table(quote_table_name(table))


def run_churn_ledger(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                     table: str = LEDGER_TABLE) -> DataFrame:
    """Build the ledger, store it as ``table`` (replaced on each run) and read it back."""
    t = TableSet(spark, tables_dir)
    ledger = churn.build_ledger(t.revenue_entries, t.account_status, as_of)
    return store_ledger(ledger, table)


def _ledger(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return churn.build_ledger(t.revenue_entries, t.account_status, as_of)


def run_churn_rate(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.churn_rate(_ledger(spark, tables_dir, as_of))


def run_churn_status_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.churn_status_counts(_ledger(spark, tables_dir, as_of))


def run_revenue_bridge(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.revenue_bridge(_ledger(spark, tables_dir, as_of))


def run_churn_summary(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.churn_summary(_ledger(spark, tables_dir, as_of))


def run_status_transitions(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.status_transitions(_ledger(spark, tables_dir, as_of))


def run_final_churn_events(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, tables_dir)
    ledger = churn.build_ledger(t.revenue_entries, t.account_status, as_of, keep_closed=True)
    return churn.final_churn_events(ledger)


def run_cohort_retention(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return churn.cohort_retention(churn.build_ledger(t.revenue_entries, t.account_status, as_of),
                                  t.bank_users, first_of_month(as_of))


def run_revenue_concentration(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn.revenue_concentration(
        churn.monthly_revenue(TableSet(spark, tables_dir).revenue_entries, as_of))


def run_churn_report_revisions(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """How far each month's first published churn figures lie from today's."""
    return churn_revisions.report_revisions(TableSet(spark, tables_dir).revenue_entries, as_of)


def run_churn_risk_scores(spark: SparkSession, tables_dir: str, as_of=SCORED_ON) -> DataFrame:
    """The chance that each active member churns in the three months from ``as_of``'s month on."""
    monthly = churn.monthly_revenue(TableSet(spark, tables_dir).revenue_entries, as_of)
    return churn_risk.churn_risk_scores(monthly, add_months(first_of_month(as_of), -1))


def run_revenue_by_account_state(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return account_states.revenue_by_account_state(t.revenue_entries, t.account_history, as_of)


def run_member_survival(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return survival.member_survival(_ledger(spark, tables_dir, as_of), t.bank_users, t.house_accounts, t.application_sources)


def run_churn_drivers(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return churn_drivers.churn_drivers(_ledger(spark, tables_dir, as_of), TableSet(spark, tables_dir).application_sources)


def run_revenue_forecast(spark: SparkSession, tables_dir: str, start=SCORED_ON) -> DataFrame:
    """Whole planning job: the quarter from ``start`` on, from nothing dated later."""
    t = TableSet(spark, tables_dir)
    monthly = revenue_forecast.channel_months(t.revenue_entries, t.bank_users, t.house_accounts, t.application_sources, first_of_month(start))
    return revenue_forecast.revenue_forecast(monthly, start)


# Report views over the stored ledger, in Spark SQL; ``{table}`` is the ledger.
CHURN_RATE_VIEW = """
SELECT month, CAST(avg(churned) AS DOUBLE) AS churn_rate
FROM {table} WHERE status <> 'dormant' GROUP BY month
"""

CHURN_STATUS_VIEW = """
SELECT month,
       CAST(coalesce(sum(is_new), 0) AS BIGINT) AS new_customers,
       CAST(coalesce(sum(is_in_use), 0) AS BIGINT) AS retained_customers,
       CAST(coalesce(sum(is_churned), 0) AS BIGINT) AS churned_customers,
       CAST(coalesce(sum(is_dormant), 0) AS BIGINT) AS dormant_customers,
       CAST(count(*) AS BIGINT) AS total_customers
FROM (SELECT month, user_id,
             max(CAST(status = 'new' AS INT)) AS is_new,
             max(CAST(status = 'in use' AS INT)) AS is_in_use,
             max(CAST(status = 'churned' AS INT)) AS is_churned,
             max(CAST(status = 'dormant' AS INT)) AS is_dormant
      FROM {table} WHERE user_id IS NOT NULL GROUP BY month, user_id) per_user
GROUP BY month
"""

REVENUE_BRIDGE_VIEW = """
SELECT month,
       CAST(sum(revenue_est) AS DECIMAL(38,2)) AS revenue_est,
       CAST(sum(retained_revenue_est) AS DECIMAL(38,2)) AS retained_revenue_est,
       CAST(coalesce(sum(CASE WHEN revenue_category = 'new revenue' THEN revenue_est ELSE 0 END), 0)
            AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(CASE WHEN revenue_category = 'expansion revenue' THEN delta_revenue_est ELSE 0 END), 0)
            AS DECIMAL(38,2)) AS expansion_revenue,
       CAST(coalesce(sum(CASE WHEN revenue_category = 'churn revenue' THEN delta_revenue_est ELSE 0 END), 0)
            AS DECIMAL(38,2)) AS churn_revenue
FROM {table} GROUP BY month
"""


# All of the above from one scan: the ledger has one row for each user and month.
CHURN_SUMMARY_VIEW = """
SELECT month,
       CAST(avg(churned) FILTER (WHERE status <> 'dormant') AS DOUBLE) AS churn_rate,
       count_if(status = 'new') AS new_customers, count_if(status = 'in use') AS retained_customers,
       count_if(status = 'churned') AS churned_customers, count_if(status = 'dormant') AS dormant_customers,
       CAST(sum(revenue_est) AS DECIMAL(38,2)) AS revenue_est,
       CAST(sum(retained_revenue_est) AS DECIMAL(38,2)) AS retained_revenue_est,
       CAST(coalesce(sum(revenue_est) FILTER (WHERE revenue_category = 'new revenue'), 0) AS DECIMAL(38,2)) AS new_revenue,
       CAST(coalesce(sum(delta_revenue_est) FILTER (WHERE revenue_category = 'expansion revenue'), 0) AS DECIMAL(38,2)) AS expansion_revenue,
       CAST(coalesce(sum(delta_revenue_est) FILTER (WHERE revenue_category = 'churn revenue'), 0) AS DECIMAL(38,2)) AS churn_revenue
FROM {table} GROUP BY month HAVING count_if(status <> 'dormant') > 0
"""


def run_churn_report_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF,
                             table: str = LEDGER_TABLE, buckets: int | None = None) -> DataFrame:
    """Whole churn job: replace the ledger, recreate the four report views, return the summary.

    The ledger is the only stored table (clustered by user, sorted by user and
    month); intermediate stages stay lazy and leave nothing behind.  Rerunning
    with the same inputs leaves the same table and views.
    """
    t = TableSet(spark, tables_dir)
    ledger = churn.build_ledger(t.revenue_entries, t.account_status, as_of)
    views = {f"{table}_rate": CHURN_RATE_VIEW, f"{table}_status": CHURN_STATUS_VIEW, f"{table}_revenue": REVENUE_BRIDGE_VIEW,
             f"{table}_summary": CHURN_SUMMARY_VIEW}
    publish_table(ledger, table, bucket_by="user_id", buckets=buckets, sort_by=["user_id", "month"], views=views)
    return spark.table(quote_table_name(f"{table}_summary"))
