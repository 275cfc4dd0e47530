"""seatlens: software-seat spend audit and cohort retention on Apache Spark.

The library reads staff, paid-seat and usage tables, classifies every paid
seat as held by a departed employee, unused, barely used or healthy, totals the
waste by department, tool and category, and measures month-by-month cohort
retention per tool.  Every operator is a function from DataFrames to
DataFrames built on Spark's DataFrame and SQL APIs, so Catalyst plans the work
and it scales with the cluster.
"""

from seatlens.rules import AuditRules, DEFAULT_RULES

__all__ = ["AuditRules", "DEFAULT_RULES"]
