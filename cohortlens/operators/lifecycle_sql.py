"""DuckDB statements of what the lifecycle reports return."""

ONBOARDING_FUNNEL_SQL = """
WITH a AS (SELECT user_id, min(audited_at) AS first, coalesce(bool_or(status = 'ACTIVE'), false) AS approved
           FROM application_audit WHERE user_id IS NOT NULL GROUP BY 1),
u AS (SELECT user_id, coalesce(bool_or(is_test_user = false), false) AS real, min(first_account_open_date) AS opened_on FROM bank_users GROUP BY 1),
r AS (SELECT a.*, u.opened_on, EXISTS (SELECT 1 FROM revenue_entries e WHERE e.user_id = a.user_id AND e.revenue_est > 0
                                       AND e.date >= u.opened_on + 180) AS earns
      FROM a LEFT JOIN u USING (user_id) WHERE u.user_id IS NULL OR u.real)
SELECT CAST(date_trunc('month', first AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles') AS DATE) AS month,
       coalesce(s.channel, 'unknown') AS channel, count(*) AS applicants, count(*) FILTER (approved) AS approved,
       count(*) FILTER (approved AND opened_on IS NOT NULL) AS opened, count(*) FILTER (approved AND opened_on IS NOT NULL AND earns) AS retained
FROM r LEFT JOIN (SELECT DISTINCT user_id, channel FROM application_sources) s USING (user_id) GROUP BY 1, 2"""

COHORT_LIFETIME_VALUE_SQL = """
WITH c AS (SELECT user_id, CAST(date_trunc('month', min(customer_created_date)) AS DATE) AS cohort_month FROM bank_users
           WHERE is_test_user = false AND user_id NOT IN (SELECT user_id FROM house_accounts WHERE user_id IS NOT NULL)
           AND customer_created_date < DATE '2024-12-01' GROUP BY 1),
e AS (SELECT cohort_month, CAST(date_trunc('month', date) AS DATE) AS month, sum(revenue_est) AS earned
      FROM (SELECT DISTINCT entry_id, user_id, date, revenue_est FROM revenue_entries) JOIN c USING (user_id) GROUP BY 1, 2),
g AS (SELECT cohort_month, count(*) AS members, unnest(range(0, date_diff('month', cohort_month, DATE '2024-12-01'))) AS n FROM c GROUP BY 1),
f AS (SELECT g.*, coalesce(earned, 0) AS revenue FROM g LEFT JOIN e ON e.cohort_month = g.cohort_month AND e.month = g.cohort_month + to_months(CAST(n AS INTEGER)))
SELECT cohort_month, CAST(n AS INTEGER) AS months_since, members, CAST(revenue AS DECIMAL(38,2)) AS revenue_est,
       CAST(sum(revenue) OVER w AS DECIMAL(38,2)) AS cumulative_revenue, CAST(sum(revenue) OVER w AS DOUBLE) / members AS revenue_per_member
FROM f WINDOW w AS (PARTITION BY cohort_month ORDER BY n)"""
