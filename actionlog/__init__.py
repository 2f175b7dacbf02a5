"""actionlog: Spark jobs for user-action and resource-usage logs.

Raw log text is read into one row per record, validated under the rule set of
each job, then filtered or aggregated with built-in DataFrame operations.  Every
job also reports data-quality counters that account for each rejected record.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
