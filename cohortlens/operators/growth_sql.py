"""DuckDB statements that state what the acquisition operators return.

``{start}`` and ``{as_of}`` bound the series (both inclusive).
"""

from __future__ import annotations

_SERIES = """
spine AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '{start}', DATE '{as_of}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
daily AS (
  SELECT customer_created_date AS date, count(DISTINCT user_id) AS n FROM bank_users
  WHERE is_test_user = false AND customer_created_date BETWEEN DATE '{start}' AND DATE '{as_of}'
  GROUP BY 1
),
running AS (
  SELECT s.date, CAST(coalesce(d.n, 0) AS BIGINT) AS num_users,
         CAST(sum(coalesce(d.n, 0)) OVER (ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_users
  FROM spine s LEFT JOIN daily d ON d.date = s.date
),
series AS (SELECT * FROM running WHERE cumulative_users > 0),
growth AS (
  SELECT date, cumulative_users,
         CAST(cumulative_users - lag(cumulative_users, 30) OVER (ORDER BY date) AS BIGINT) AS new_users_30,
         CAST(cumulative_users - lag(cumulative_users, 30) OVER (ORDER BY date) AS DOUBLE)
           / nullif(lag(cumulative_users, 30) OVER (ORDER BY date), 0) AS growth_30
  FROM series
)"""

CUMULATIVE_USERS_SQL = "WITH " + _SERIES + "\nSELECT date, num_users, cumulative_users FROM series"

ACQUISITION_GROWTH_SERIES_SQL = "WITH " + _SERIES + "\nSELECT * FROM growth"

PERIOD_GROWTH_SQL = "WITH " + _SERIES + """
SELECT date, cumulative_users, new_users_30 AS new_users, growth_30 AS growth
FROM growth ORDER BY date DESC LIMIT 1"""

MILESTONE_VALUES_SQL = "WITH " + _SERIES + """,
milestones AS (SELECT * FROM (VALUES {milestones}) m(date, label))
SELECT CAST(m.date AS DATE) AS date, m.label, s.cumulative_users
FROM milestones m LEFT JOIN series s ON s.date = CAST(m.date AS DATE)"""


def milestone_values_sql(milestones) -> str:
    """Milestone statement with the given (date, label) pairs inlined."""
    rows = ", ".join(f"(DATE '{d.isoformat()}', '{label}')" for d, label in milestones)
    return MILESTONE_VALUES_SQL.replace("{milestones}", rows)
