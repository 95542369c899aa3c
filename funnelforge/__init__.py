"""Growth and product analytics on Spark.

Turns raw CRM, billing, app-event, store-subscription and assessment tables into
reporting tables: lead and payment attribution, signup funnels, trial-to-paid and
churn cohorts, assessment completion, lead history and data-quality checks.

Every job is a composition of DataFrame operations, so Catalyst plans it and the
work runs on the executors.
"""

from funnelforge.settings import Settings

__all__ = ["Settings"]
