"""DuckDB statements that state what the panel operators return.

``{cutoff}`` is the tenure cutoff (first of the as-of month minus the tenure),
``{last_month}`` the month before the as-of month, ``{seed}`` and ``{n}`` the
sample parameters.
"""

from __future__ import annotations

_USAGE = """
usage AS (
  SELECT DISTINCT g.user_id, g.goal_ref, g.purpose, g.created_ts, g.name,
         CAST(date_trunc('month', t.created_ts) AS DATE) AS transaction_month
  FROM goals g JOIN bank_users u ON u.user_id = g.user_id
  JOIN goal_transactions t ON t.goal_ref = g.goal_ref
  WHERE u.cohort_date <= DATE '{cutoff}' AND g.has_named_frequency = true AND g.is_archived = false
    AND g.purpose = 'EXPENSE' AND t.is_associated = true
)"""

FEATURE_USAGE_MONTHS_SQL = "WITH " + _USAGE + "\nSELECT * FROM usage"

_SUSTAINED = _USAGE + """,
counts AS (SELECT user_id, transaction_month, count(DISTINCT goal_ref) AS n FROM usage GROUP BY 1, 2),
sustained AS (
  SELECT m.user_id, m.month_date, CAST(coalesce(c.n, 0) AS BIGINT) AS goals,
         sum(CAST(coalesce(c.n, 0) >= 3 AS INTEGER)) OVER (PARTITION BY m.user_id ORDER BY m.month_date
             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3 AS rolling_expense_use
  FROM user_months m LEFT JOIN counts c ON c.user_id = m.user_id AND c.transaction_month = m.month_date
  WHERE m.num_open_accounts > 0
)"""

SUSTAINED_USAGE_SQL = "WITH " + _SUSTAINED + "\nSELECT * FROM sustained"

_CANDIDATES = _SUSTAINED + """,
candidates AS (
  SELECT u.user_id, u.tracking_id, u.email, u.preferred_name, u.first_name FROM bank_users u
  WHERE u.user_id IN (SELECT user_id FROM sustained WHERE month_date = DATE '{last_month}' AND rolling_expense_use)
    AND u.is_employee = false AND u.is_ach_velocity_locked = false AND u.is_ach_linked_account_locked = false
    AND u.is_fraudster = false AND u.is_frozen = false
)"""

PANEL_CANDIDATES_SQL = "WITH " + _CANDIDATES + "\nSELECT * FROM candidates"

PANEL_SIZE_CHECK_SQL = "WITH " + _CANDIDATES + """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS candidates FROM candidates"""

PANEL_SAMPLE_SQL = "WITH " + _CANDIDATES + """
SELECT * FROM candidates ORDER BY md5('{seed}:' || CAST(user_id AS VARCHAR)), user_id LIMIT {n}"""
