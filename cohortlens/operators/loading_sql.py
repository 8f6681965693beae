"""DuckDB statements that state what the load operators return on the given tables."""

from __future__ import annotations

# goal_transactions with every column mapped onto the four load types.
CONFORMED_GOAL_TRANSACTIONS_SQL = r"""
SELECT txn_ref, goal_ref,
       regexp_replace(strftime(created_ts, '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', '') AS created_ts,
       CAST(amount AS DOUBLE) AS amount, is_associated
FROM goal_transactions"""

# goals with the literal text NULL nulled and slashes and backslashes removed.
SANITIZED_GOALS_SQL = r"""
SELECT goal_ref, user_id,
       CASE WHEN purpose = 'NULL' THEN NULL ELSE translate(purpose, '/\', '') END AS purpose,
       CASE WHEN name = 'NULL' THEN NULL ELSE translate(name, '/\', '') END AS name,
       created_ts, has_named_frequency, is_archived
FROM goals"""
