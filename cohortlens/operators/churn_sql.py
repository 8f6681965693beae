"""DuckDB statements that state what the churn operators return.

They serve as an independent check of the DataFrame code: the same tables,
registered as DuckDB views under their own names, must give the same rows.
``{cutoff}`` is the first day of the reporting month (entries on or after it
are left out).  Decimal means are computed exactly in integers and rounded
half away from zero, as Spark's decimal average does.
"""

from __future__ import annotations


def exact_mean_sql(sum_expr: str, count_expr: str, scale_in: int = 2, scale_out: int = 6) -> str:
    """Exact decimal mean of a sum with ``scale_in`` places, rounded half up to ``scale_out``."""
    shift_in = 10 ** scale_in
    shift = 10 ** (scale_out - scale_in)
    num = f"(CAST(({sum_expr}) * {shift_in} AS HUGEINT) * {shift})"
    cnt = f"CAST(({count_expr}) AS HUGEINT)"
    rounded = (f"CASE WHEN {cnt} = 0 THEN NULL WHEN {num} >= 0 THEN (2 * {num} + {cnt}) // (2 * {cnt}) "
               f"ELSE -((2 * (-{num}) + {cnt}) // (2 * {cnt})) END")
    return f"(CAST({rounded} AS DECIMAL(38,0)) * CAST(1e-{scale_out} AS DECIMAL({scale_out + 1},{scale_out})))"


CLOSED_ACCOUNTS_SQL = """
SELECT DISTINCT CAST(date_trunc('month', change_timestamp) AS DATE) AS month, user_id,
       CAST(1 AS INTEGER) AS closed
FROM account_status WHERE account_state_id = 'retired'
"""

_MONTHLY_CTE = """
entries AS (
  SELECT DISTINCT ON (entry_id) entry_id, user_id, date, revenue_est
  FROM revenue_entries WHERE date < DATE '{cutoff}'
),
monthly AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, user_id,
         CAST(sum(revenue_est) AS DECIMAL(28,2)) AS revenue_est
  FROM entries GROUP BY 1, 2
)"""

MONTHLY_REVENUE_SQL = "WITH " + _MONTHLY_CTE + "\nSELECT month, user_id, revenue_est FROM monthly"

_ROLLING_CTE = _MONTHLY_CTE + """,
closures AS (""" + CLOSED_ACCOUNTS_SQL + """),
rolling_raw AS (
  SELECT m.month, m.user_id, m.revenue_est,
         sum(m.revenue_est) OVER w3 AS s3, count(m.revenue_est) OVER w3 AS n3,
         stddev_pop(m.revenue_est) OVER w3 AS stddev_revenue,
         CAST(row_number() OVER w AS INTEGER) AS months_enrolled,
         CAST(coalesce(c.closed, 0) AS INTEGER) AS closed
  FROM monthly m LEFT JOIN closures c ON c.user_id = m.user_id AND c.month = m.month
  WINDOW w AS (PARTITION BY m.user_id ORDER BY m.month),
         w3 AS (PARTITION BY m.user_id ORDER BY m.month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
rolling AS (
  SELECT month, user_id, revenue_est,
         CAST(""" + exact_mean_sql("s3", "n3") + """ AS DECIMAL(32,6)) AS ma_revenue,
         stddev_revenue, months_enrolled, closed
  FROM rolling_raw
),
deltas AS (
  SELECT month, user_id, months_enrolled, revenue_est,
         lag(revenue_est) OVER w AS prev_revenue_est, ma_revenue,
         lag(ma_revenue) OVER w AS prev_ma_revenue, stddev_revenue,
         lag(stddev_revenue) OVER w AS prev_stddev_revenue,
         CAST(ma_revenue AS DOUBLE) - 2 * stddev_revenue AS low_bound, closed
  FROM rolling WINDOW w AS (PARTITION BY user_id ORDER BY month)
)"""

ROLLING_REVENUE_SQL = "WITH " + _ROLLING_CTE + """
SELECT month, user_id, revenue_est, ma_revenue, stddev_revenue, months_enrolled, closed FROM rolling"""

REVENUE_DELTAS_SQL = "WITH " + _ROLLING_CTE + "\nSELECT * FROM deltas"

_LABELLED_CTE = _ROLLING_CTE + """,
labelled AS (
  SELECT month, user_id, months_enrolled, revenue_est,
         CAST(coalesce(prev_revenue_est, 0) AS DECIMAL(28,2)) AS prev_filled,
         CAST(revenue_est - coalesce(prev_revenue_est, 0) AS DECIMAL(29,2)) AS delta_revenue_est,
         CAST(CASE WHEN months_enrolled <= 3 THEN NULL
                   WHEN revenue_est >= prev_revenue_est THEN prev_revenue_est
                   ELSE revenue_est END AS DECIMAL(28,2)) AS retained_revenue_est,
         CASE WHEN months_enrolled <= 3 THEN 'new revenue'
              WHEN revenue_est >= prev_revenue_est THEN 'expansion revenue'
              WHEN revenue_est < prev_revenue_est THEN 'churn revenue' END AS revenue_category,
         CASE WHEN months_enrolled <= 3 THEN 'new'
              WHEN ma_revenue = 0 AND prev_ma_revenue <> 0 THEN 'churned'
              WHEN ma_revenue = 0 AND prev_ma_revenue = 0 THEN 'dormant'
              ELSE 'in use' END AS status,
         closed
  FROM deltas
),
counted AS (
  SELECT *, CAST(status = 'churned' AS INTEGER) AS churned,
         lag(status) OVER w AS prev_status,
         sum(CAST(status = 'churned' AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS events,
         sum(CAST(status = 'churned' AS INTEGER)) OVER (PARTITION BY user_id) AS total
  FROM labelled WINDOW w AS (PARTITION BY user_id ORDER BY month)
),
ledger AS (
  SELECT month, user_id, months_enrolled, revenue_est, prev_filled AS prev_revenue_est,
         delta_revenue_est, retained_revenue_est, revenue_category, status, churned, prev_status,
         CAST(CASE WHEN closed = 1 AND events = 0 THEN 1
                   WHEN status = 'churned' AND events = total THEN 1 ELSE 0 END AS INTEGER) AS last_churn,
         closed
  FROM counted
)"""

REVENUE_MOVEMENT_SQL = "WITH " + _LABELLED_CTE + """
SELECT month, user_id, months_enrolled, revenue_est, prev_filled AS prev_revenue_est,
       delta_revenue_est, retained_revenue_est, revenue_category FROM labelled"""

LIFECYCLE_STATUS_SQL = "WITH " + _LABELLED_CTE + """
SELECT month, user_id, months_enrolled, status, CAST(status = 'churned' AS INTEGER) AS churned
FROM labelled"""

CHURN_LEDGER_SQL = "WITH " + _LABELLED_CTE + """
SELECT month, user_id, months_enrolled, revenue_est, prev_revenue_est, delta_revenue_est,
       retained_revenue_est, revenue_category, status, churned, prev_status, last_churn FROM ledger"""

_RATE = """SELECT month, CAST(avg(churned) AS DOUBLE) AS churn_rate
FROM ledger WHERE status <> 'dormant' GROUP BY month"""

_STATUS = """SELECT month,
  CAST(count(DISTINCT CASE WHEN status = 'new' THEN user_id END) AS BIGINT) AS new_customers,
  CAST(count(DISTINCT CASE WHEN status = 'in use' THEN user_id END) AS BIGINT) AS retained_customers,
  CAST(count(DISTINCT CASE WHEN status = 'churned' THEN user_id END) AS BIGINT) AS churned_customers,
  CAST(count(DISTINCT CASE WHEN status = 'dormant' THEN user_id END) AS BIGINT) AS dormant_customers,
  CAST(count(DISTINCT user_id) AS BIGINT) AS total_customers
FROM ledger GROUP BY month"""

_BRIDGE = """SELECT month,
  CAST(sum(revenue_est) AS DECIMAL(38,2)) AS revenue_est,
  CAST(sum(retained_revenue_est) AS DECIMAL(38,2)) AS retained_revenue_est,
  CAST(coalesce(sum(CASE WHEN revenue_category = 'new revenue' THEN revenue_est ELSE 0 END), 0) AS DECIMAL(38,2)) AS new_revenue,
  CAST(coalesce(sum(CASE WHEN revenue_category = 'expansion revenue' THEN delta_revenue_est ELSE 0 END), 0) AS DECIMAL(38,2)) AS expansion_revenue,
  CAST(coalesce(sum(CASE WHEN revenue_category = 'churn revenue' THEN delta_revenue_est ELSE 0 END), 0) AS DECIMAL(38,2)) AS churn_revenue
FROM ledger GROUP BY month"""

CHURN_RATE_SQL = "WITH " + _LABELLED_CTE + "\n" + _RATE
CHURN_STATUS_COUNTS_SQL = "WITH " + _LABELLED_CTE + "\n" + _STATUS
REVENUE_BRIDGE_SQL = "WITH " + _LABELLED_CTE + "\n" + _BRIDGE

CHURN_SUMMARY_SQL = "WITH " + _LABELLED_CTE + f""",
rate AS ({_RATE}), status_counts AS ({_STATUS}), bridge AS ({_BRIDGE})
SELECT r.month, r.churn_rate, s.new_customers, s.retained_customers, s.churned_customers,
       s.dormant_customers, b.revenue_est, b.retained_revenue_est, b.new_revenue,
       b.expansion_revenue, b.churn_revenue
FROM rate r JOIN status_counts s ON r.month = s.month JOIN bridge b ON r.month = b.month"""

STATUS_TRANSITIONS_SQL = "WITH " + _LABELLED_CTE + """
SELECT month, prev_status, status, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ledger GROUP BY month, prev_status, status"""

FINAL_CHURN_EVENTS_SQL = "WITH " + _LABELLED_CTE + """
SELECT user_id, month, status, CAST(closed AS INTEGER) AS closed FROM ledger WHERE last_churn = 1"""

# Members of each sign-up month still new or in use, months after sign-up.
COHORT_RETENTION_SQL = "WITH " + _LABELLED_CTE + """,
cohorts AS (
  SELECT user_id, min(CAST(date_trunc('month', customer_created_date) AS DATE)) AS cohort_month
  FROM bank_users
  WHERE is_test_user = false AND user_id IS NOT NULL AND customer_created_date IS NOT NULL
  GROUP BY user_id
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
seen AS (
  SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, l.month) AS INTEGER) AS months_since_signup,
         count(*) FILTER (WHERE l.status IN ('new', 'in use')) AS active_members
  FROM ledger l JOIN cohorts c ON l.user_id = c.user_id
  WHERE l.month >= c.cohort_month
  GROUP BY 1, 2
),
grid AS (
  SELECT cohort_month, cohort_size,
         CAST(unnest(range(0, date_diff('month', cohort_month, DATE '{cutoff}'))) AS INTEGER) AS months_since_signup
  FROM sizes
)
SELECT g.cohort_month, g.months_since_signup, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(s.active_members, 0) AS BIGINT) AS active_members,
       CAST(coalesce(s.active_members, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN seen s ON s.cohort_month = g.cohort_month AND s.months_since_signup = g.months_since_signup"""

# Share of each month's revenue held by the top 1% of earning members, and by the largest one.
REVENUE_CONCENTRATION_SQL = "WITH " + _MONTHLY_CTE + """,
ranked AS (
  SELECT month, user_id, revenue_est,
         row_number() OVER (PARTITION BY month ORDER BY revenue_est DESC, user_id) AS r,
         count(*) OVER (PARTITION BY month) AS members
  FROM monthly WHERE revenue_est IS NOT NULL AND user_id IS NOT NULL
),
per_month AS (
  SELECT month, any_value(members) AS members, any_value(CAST(ceil(members * 0.01) AS BIGINT)) AS top_members,
         sum(revenue_est) AS revenue_est,
         sum(revenue_est) FILTER (WHERE r <= ceil(members * 0.01)) AS top_revenue_est,
         max(revenue_est) FILTER (WHERE r = 1) AS largest
  FROM ranked GROUP BY month
)
SELECT month, CAST(members AS BIGINT) AS members, top_members,
       CAST(revenue_est AS DECIMAL(38,2)) AS revenue_est,
       CAST(top_revenue_est AS DECIMAL(38,2)) AS top_revenue_est,
       CASE WHEN revenue_est <> 0 THEN CAST(top_revenue_est AS DOUBLE) / CAST(revenue_est AS DOUBLE) END AS top_share,
       CASE WHEN revenue_est <> 0 THEN CAST(largest AS DOUBLE) / CAST(revenue_est AS DOUBLE) END AS largest_share
FROM per_month"""
