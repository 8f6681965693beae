"""Physical-plan checks: pushdown, pruning, no Python rows, no one-task windows over users."""

import re

import pytest

from cohortlens.plans import alert_reports, churn_reports, experiment_runs, panel_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_without_partition(plan: str):
    """Exchanges that gather every row into one task, as an unpartitioned window needs."""
    return [line for line in plan.splitlines() if re.search(r"Exchange SinglePartition", line)]


@pytest.mark.parametrize("run", [churn_reports.run_churn_summary, churn_reports.run_final_churn_events,
                                 panel_reports.run_research_panel_pull, experiment_runs.run_contact_baseline])
def test_no_python_and_no_global_window(spark, tables_dir, run):
    plan = _plan(run(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _windows_without_partition(plan) == []


def test_revenue_scan_is_pruned_and_filtered(spark, tables_dir):
    plan = _plan(churn_reports.run_churn_summary(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(date), LessThan(date,2024-12-01)]" in plan
    scan = next(line for line in plan.splitlines() if "revenue_entries" in line)
    assert "entry_type" not in scan and "posted_at" not in scan


def test_first_outcome_rank_is_trimmed_before_the_shuffle(spark, tables_dir):
    plan = _plan(alert_reports.run_first_outcomes(spark, tables_dir))
    assert "WindowGroupLimit" in plan


def test_alert_series_window_runs_on_hours_only(spark, tables_dir):
    plan = _plan(alert_reports.run_outcome_alert_history(spark, tables_dir))
    assert "EvalPython" not in plan
    assert _windows_without_partition(plan), "the hourly series is one ordered series"


@pytest.mark.parametrize("run", [churn_reports.run_cohort_retention, churn_reports.run_revenue_concentration])
def test_new_reports_stay_in_the_jvm_and_partitioned(spark, tables_dir, run):
    plan = _plan(run(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _windows_without_partition(plan) == []


@pytest.mark.parametrize("run", [experiment_runs.run_support_touches, experiment_runs.run_random_split,
                                 churn_reports.run_revenue_concentration])
def test_ordinals_use_no_row_number_over_raw_rows(spark, tables_dir, run):
    plan = _plan(run(spark, tables_dir))
    assert "row_number" not in plan
    # Positions come from the checkpointed range partitions, read back as an RDD scan.
    assert "Scan ExistingRDD" in plan
