"""DuckDB statements that state what the experiment operators return.

Parameters: ``{monday}``/``{sunday}`` bound the cohort week, ``{as_of}`` is the
as-of date, ``{lo90}`` and ``{lo30}`` the exclusive lower bounds of the 90- and
30-day lookbacks, ``{seed}`` and ``{attempt}`` the split's hash prefix.
"""

from __future__ import annotations

from cohortlens.operators.churn_sql import exact_mean_sql

_COHORT = """
cohort AS (
  SELECT user_id FROM bank_users
  WHERE num_open_accounts > 0 AND first_account_open_date BETWEEN DATE '{monday}' AND DATE '{sunday}'
    AND user_id IS NOT NULL
    AND user_id NOT IN (SELECT user_id FROM fraud_flags WHERE user_id IS NOT NULL)
)"""

ELIGIBLE_COHORT_SQL = "WITH " + _COHORT + "\nSELECT user_id FROM cohort"

UNFLAGGED_USERS_NOT_IN_SQL = """
SELECT user_id FROM bank_users WHERE user_id NOT IN (SELECT user_id FROM fraud_flags)"""

RANDOM_SPLIT_SQL = "WITH " + _COHORT + """,
ranked AS (
  SELECT user_id, row_number() OVER (ORDER BY md5('{seed}:{attempt}:' || CAST(user_id AS VARCHAR)), user_id) AS r,
         count(*) OVER () AS n
  FROM cohort
)
SELECT user_id, CASE WHEN r <= n // 2 THEN 'experimental' ELSE 'control' END AS arm
FROM ranked WHERE r <= 2 * (n // 2)"""

ACTIVITY_BASELINE_SQL = "WITH " + _COHORT + """,
rows90 AS (
  SELECT DISTINCT ON (user_id, date) * FROM daily_metrics
  WHERE date > DATE '{lo90}' AND date <= DATE '{as_of}' AND user_id IN (SELECT user_id FROM cohort)
)
SELECT user_id,
       CAST(""" + exact_mean_sql("sum(balance)", "count(balance)") + """ AS DECIMAL(22,6)) AS avg_balance,
       CAST(sum(deposit_volume) AS DECIMAL(28,2)) AS deposits_past90,
       CAST(sum(swipe_volume) AS DECIMAL(28,2)) AS swipe_vol_past90,
       CAST(sum(swipe_count) AS BIGINT) AS swipe_count_past90
FROM rows90 GROUP BY user_id"""

_CALLS = _COHORT + """,
calls_q AS (
  SELECT user_id, created_at, 'call' AS contact_type, call_id AS thread_id, call_id AS touch_id
  FROM support_calls
  WHERE coalesce(duration, CAST(epoch(date_trunc('second', updated_at)) - epoch(date_trunc('second', created_at)) AS BIGINT)) > 30
    AND src <> '8005550100'
    AND (lastdata IS NULL OR NOT regexp_matches(lastdata, 'wallet|token'))
    AND date_trunc('hour', created_at) IN (SELECT hour FROM agent_hours)
    AND user_id IN (SELECT user_id FROM cohort)
)"""

QUALIFYING_CALLS_SQL = "WITH " + _CALLS + "\nSELECT * FROM calls_q"

_MESSAGES = _CALLS + """,
messages_q AS (
  SELECT user_id, created_at, 'chat' AS contact_type, chat_uuid AS thread_id, uuid AS touch_id
  FROM (SELECT DISTINCT ON (uuid) * FROM support_messages
        WHERE sender IS NULL AND subject IS NOT NULL
          AND subject NOT IN ('Wallet Pay Verification', 'Tap Pay Verification')
          AND user_id IN (SELECT user_id FROM cohort)) m
)"""

QUALIFYING_MESSAGES_SQL = "WITH " + _MESSAGES + "\nSELECT * FROM messages_q"

_TOUCHES = _MESSAGES + """,
touches AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY date_trunc('week', created_at), thread_id
                                    ORDER BY created_at, touch_id) AS INTEGER) AS order_within_thread
  FROM (SELECT * FROM calls_q UNION ALL SELECT * FROM messages_q) u
  WHERE created_at > TIMESTAMP '{lo30} 00:00:00' AND created_at <= TIMESTAMP '{as_of} 00:00:00'
),
counts AS (
  SELECT user_id,
         CAST(count(*) FILTER (WHERE contact_type = 'call') AS BIGINT) AS count_calls,
         CAST(count(*) FILTER (WHERE contact_type = 'chat' AND order_within_thread = 1) AS BIGINT) AS count_chats,
         CAST(count(*) FILTER (WHERE contact_type = 'chat') AS BIGINT) AS count_messages
  FROM touches GROUP BY user_id
),
contact_counts AS (
  SELECT *, CAST(CASE WHEN count_chats > 0 THEN count_messages // count_chats END AS BIGINT) AS messages_per_chat,
         CAST(count_calls + count_messages AS BIGINT) AS total_contact
  FROM counts
)"""

SUPPORT_TOUCHES_SQL = "WITH " + _TOUCHES + "\nSELECT * FROM touches"

CONTACT_COUNTS_SQL = "WITH " + _TOUCHES + """
SELECT user_id, count_calls, count_chats, count_messages, messages_per_chat, total_contact FROM contact_counts"""

CONTACT_BASELINE_SQL = "WITH " + _TOUCHES + """
SELECT c.user_id, CAST(cc.user_id IS NOT NULL AS INTEGER) AS unique_contact,
       CAST(coalesce(cc.total_contact, 0) AS BIGINT) AS total_contact
FROM cohort c LEFT JOIN contact_counts cc ON cc.user_id = c.user_id
WHERE c.user_id IN (SELECT user_id FROM bank_users)
  AND c.user_id NOT IN (SELECT user_id FROM fraud_flags WHERE user_id IS NOT NULL)
  AND c.user_id IN (SELECT user_id FROM daily_metrics WHERE date > DATE '{lo30}' AND date <= DATE '{as_of}')"""
