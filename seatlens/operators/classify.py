"""Waste classifiers.

The report rules (configurable) and the BI view rules (fixed) differ on
purpose and neither can be derived from the other:

* report: exact `Terminated` status; logins = 0 is zombie; logins <= bound is
  at-risk; otherwise healthy.  A NULL count fails both tests.
* view: status compared after trimming spaces and lower-casing; the login
  count is truncated to an integer first; <= 0 is zombie, <= 4 at-risk; a
  seat matching none has no tier (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions import norm_status, truncate_to_long
from seatlens.operators.ledger import LEDGER_COLUMNS
from seatlens.rules import (
    DEFAULT_RULES,
    VIEW_AT_RISK_BOUND,
    VIEW_LABEL_AT_RISK,
    VIEW_LABEL_TERMINATED,
    VIEW_LABEL_ZOMBIE,
    AuditRules,
)

ANNUAL = "decimal(20,2)"

# DuckDB statement of classify_seats; {terminated}, {zombie}, {at_risk},
# {healthy} and {bound} are the rule settings.
CLASSIFIED_SEATS_SQL = """
SELECT l.*,
       CASE WHEN l.emp_status = 'Terminated' THEN '{terminated}'
            WHEN l.logins_last_30_days = 0 THEN '{zombie}'
            WHEN l.logins_last_30_days <= {bound} THEN '{at_risk}'
            ELSE '{healthy}' END AS waste_category,
       CAST(l.monthly_cost * 12 AS DECIMAL(20,2)) AS annual_waste
FROM (
  SELECT s.sub_id, s.emp_id, s.tool_name, s.monthly_cost, s.license_status,
         e.name, e.email, e.department, e.status AS emp_status,
         u.last_login_date, u.logins_last_30_days
  FROM subscriptions s
  JOIN employees e ON e.emp_id = s.emp_id
  JOIN usage_logs u
    ON u.sub_id = s.sub_id AND u.emp_id = s.emp_id AND u.tool_name = s.tool_name
  WHERE s.license_status = 'Active'
) l
"""


def classified_seats_sql(rules: AuditRules = DEFAULT_RULES) -> str:
    def q(s: str) -> str:
        return s.replace("'", "''")

    return CLASSIFIED_SEATS_SQL.format(
        terminated=q(rules.label_terminated),
        zombie=q(rules.label_zombie),
        at_risk=q(rules.label_at_risk),
        healthy=q(rules.label_healthy),
        bound=repr(float(rules.low_usage_threshold)),
    )


def report_tier(emp_status: Column, logins: Column, rules: AuditRules = DEFAULT_RULES) -> Column:
    """Waste label under the report rules; first matching rule wins."""
    return (
        F.when(emp_status == "Terminated", F.lit(rules.label_terminated))
        .when(logins == 0, F.lit(rules.label_zombie))
        .when(logins <= F.lit(float(rules.low_usage_threshold)), F.lit(rules.label_at_risk))
        .otherwise(F.lit(rules.label_healthy))
    )


def annualise(monthly_cost: Column) -> Column:
    """Monthly cost times twelve; NULL stays NULL."""
    return (monthly_cost * F.lit(12)).cast(ANNUAL)


def classify_seats(ledger: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Every ledger row with its waste_category and annual_waste."""
    return ledger.select(
        *LEDGER_COLUMNS,
        report_tier(F.col("emp_status"), F.col("logins_last_30_days"), rules).alias("waste_category"),
        annualise(F.col("monthly_cost")).alias("annual_waste"),
    )


def wasted(classified: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose label is not the healthy one."""
    return classified.where(F.col("waste_category") != F.lit(rules.label_healthy))


def view_logins(logins: Column) -> Column:
    """Login count as the BI views read it: truncated toward zero."""
    return truncate_to_long(logins)


def view_tier(emp_status: Column, logins: Column) -> Column:
    """Waste label under the BI view rules; NULL for a seat that is not waste.

    `logins` must already be truncated (see view_logins)."""
    return (
        F.when(norm_status(emp_status) == "terminated", F.lit(VIEW_LABEL_TERMINATED))
        .when(logins <= 0, F.lit(VIEW_LABEL_ZOMBIE))
        .when(logins <= VIEW_AT_RISK_BOUND, F.lit(VIEW_LABEL_AT_RISK))
    )
