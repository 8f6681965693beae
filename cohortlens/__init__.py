"""Customer-lifecycle analytics on Spark.

Composable DataFrame operators for monthly churn and revenue movement,
hourly application-outcome alerts, acquisition growth, research-panel
selection, balanced experiment assignment and typed file loads.  Every
operator takes and returns DataFrames, reads time from an explicit
``as_of`` argument and draws randomness from an explicit seed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
