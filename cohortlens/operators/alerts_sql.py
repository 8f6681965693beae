"""DuckDB statements that state what the alert operators return.

``{since}`` and ``{cutoff}`` are the window bounds (the cutoff being the start
of the as-of hour), ``{limit_clause}`` is empty or ``LIMIT n``.  Rounding of
scores goes through the shortest decimal text of the double, as Spark does.
"""

from __future__ import annotations

FIRST_OUTCOMES_SQL = """
SELECT DISTINCT ON (audit_id) audit_id, user_id, audited_at, status
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY audited_at) AS r
      FROM application_audit) ranked
WHERE r = 1 AND audited_at > TIMESTAMP '{since}' AND audited_at < TIMESTAMP '{cutoff}'
"""

_HOURLY = """
first_rows AS (""" + FIRST_OUTCOMES_SQL + """),
hourly AS (
  SELECT date_trunc('hour', timezone('America/Los_Angeles', audited_at AT TIME ZONE 'UTC')) AS applied_hour,
         CAST(count(DISTINCT CASE WHEN status = 'ACTIVE' THEN user_id END) AS BIGINT) AS auto_enrolled,
         CAST(count(DISTINCT CASE WHEN status = 'IDV' THEN user_id END) AS BIGINT) AS hit_idv,
         CAST(count(DISTINCT CASE WHEN status = 'AUTO_IDV' THEN user_id END) AS BIGINT) AS hit_auto_idv,
         CAST(count(DISTINCT CASE WHEN status = 'REJECTED' THEN user_id END) AS BIGINT) AS auto_rejected,
         CAST(count(DISTINCT user_id) AS BIGINT) AS applicants
  FROM first_rows GROUP BY 1
)"""

HOURLY_OUTCOMES_SQL = "WITH " + _HOURLY + "\nSELECT * FROM hourly"

_RATES = _HOURLY + """,
rates AS (
  SELECT *,
    CAST(sum(auto_enrolled) OVER w AS DOUBLE) / sum(applicants) OVER w AS enrolled_rate,
    CAST(sum(hit_idv) OVER w AS DOUBLE) / sum(applicants) OVER w AS idv_rate,
    CAST(sum(hit_auto_idv) OVER w AS DOUBLE) / sum(applicants) OVER w AS auto_idv_rate,
    CAST(sum(auto_rejected) OVER w AS DOUBLE) / sum(applicants) OVER w AS rejected_rate
  FROM hourly WINDOW w AS (ORDER BY applied_hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
)"""

ROLLING_OUTCOME_RATES_SQL = "WITH " + _RATES + "\nSELECT * FROM rates"


def _score(rate: str) -> str:
    return (f"100 * CAST(round(CAST(CAST(sqrt(var_samp({rate}) OVER w2) AS VARCHAR) AS DECIMAL(38,18)), 3)"
            f" AS DOUBLE)")


_SCORES = _RATES + f""",
scores AS (
  SELECT *,
    {_score('enrolled_rate')} AS enrolled_variance_sqrt,
    {_score('rejected_rate')} AS rejected_variance_sqrt,
    {_score('idv_rate')} AS idv_variance_sqrt,
    {_score('auto_idv_rate')} AS auto_variance_sqrt
  FROM rates WINDOW w2 AS (ORDER BY applied_hour ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)
),
labelled AS (
  SELECT *,
    CASE WHEN (coalesce(enrolled_variance_sqrt >= 1.2, false)::INT + coalesce(rejected_variance_sqrt >= 1.2, false)::INT
               + coalesce(idv_variance_sqrt >= 1.2, false)::INT + coalesce(auto_variance_sqrt >= 1.2, false)::INT) >= 2
           THEN 'Multiple Onboarding metrics'
         WHEN enrolled_variance_sqrt >= 1.2 THEN 'Enrolled Rate'
         WHEN rejected_variance_sqrt >= 1.2 THEN 'Rejection Rate'
         WHEN idv_variance_sqrt >= 1.2 THEN 'IDV Rate'
         WHEN auto_variance_sqrt >= 1.2 THEN 'Auto IDV Rate' END AS alert_value
  FROM scores
)"""

RATE_VOLATILITY_SQL = "WITH " + _SCORES + """
SELECT applied_hour, enrolled_variance_sqrt, rejected_variance_sqrt, idv_variance_sqrt, auto_variance_sqrt
FROM scores"""

OUTCOME_ALERTS_SQL = "WITH " + _SCORES + """
SELECT applied_hour, enrolled_variance_sqrt, rejected_variance_sqrt, idv_variance_sqrt,
       auto_variance_sqrt, alert_value
FROM labelled ORDER BY applied_hour DESC {limit_clause}"""

OUTCOME_ALERT_HISTORY_SQL = "WITH " + _SCORES + """
SELECT applied_hour, applicants, enrolled_rate, idv_rate, auto_idv_rate, rejected_rate,
       enrolled_variance_sqrt, rejected_variance_sqrt, idv_variance_sqrt, auto_variance_sqrt, alert_value
FROM labelled"""
