"""What customers are worth: tutoring and app payments together, and the channel that brought them.

Billing and the app store know customers by the same id, the parent's service id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.functions.columns import convert_currency, net_of_refund, shift_minutes
from funnelforge.functions.rules import is_real_invoice
from funnelforge.plans.marketing import STAGED_PAYMENTS_SQL, lead_mart_job
from funnelforge.plans.subscriptions import (
    CLEAN_SUBSCRIPTION_EVENTS_SQL, clean_subscription_events, is_paid_event, stage_subscription_events,
)
from funnelforge.settings import DEFAULT, Settings
from funnelforge.sources.io import load_source

MONEY = "decimal(28,2)"


def tutoring_payments(payments: DataFrame) -> DataFrame:
    """(customer_id, is_app, paid_at, usd) of real tutoring payments, net of refunds."""
    net = net_of_refund(F.col("amount"), F.col("refund_flag"), F.col("refund_amount"))
    return payments.where(is_real_invoice(F.col("invoice_id"))).select(
        F.col("parent_service_id").alias("customer_id"), F.lit(False).alias("is_app"), F.col("paid_on").alias("paid_at"),
        convert_currency(net, F.col("currency_conversion_rate")).alias("usd"),
    )


def app_payments(clean: DataFrame) -> DataFrame:
    """(customer_id, is_app, paid_at, usd) of store events that were paid for; each must be there once."""
    return clean.where(is_paid_event()).select(
        F.col("app_user_id").alias("customer_id"), F.lit(True).alias("is_app"), F.col("created_on").alias("paid_at"),
        F.col("price_usd").cast("decimal(18,2)").alias("usd"),
    )


def customer_value(payments: DataFrame) -> DataFrame:
    """Per customer: payments and revenue of both products, the first payment's time and its product.

    Payments without a time count, but not as the first. Tutoring comes first on a tie.
    """
    is_app, usd = F.col("is_app"), F.coalesce("usd", F.lit(0))
    totals = payments.where("customer_id is not null").groupBy("customer_id").agg(
        F.count_if(~is_app).alias("tutoring_payments"),
        F.sum(F.when(is_app, 0).otherwise(usd)).cast(MONEY).alias("tutoring_usd"),
        F.count_if(is_app).alias("app_payments"),
        F.sum(F.when(is_app, usd).otherwise(0)).cast(MONEY).alias("app_usd"),
        F.min(F.when(F.col("paid_at").isNotNull(), F.struct("paid_at", "is_app"))).alias("first"),
    )
    return totals.select(
        "customer_id", "tutoring_payments", "tutoring_usd", "app_payments", "app_usd",
        (F.col("tutoring_usd") + F.col("app_usd")).cast(MONEY).alias("value_usd"),
        F.col("first.paid_at").alias("first_paid_at"),
        F.when(F.col("first.is_app"), "app").when(~F.col("first.is_app"), "tutoring").alias("first_product"),
    )


def with_acquisition_channel(customers: DataFrame, leads: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Add the channel of each customer's latest lead created by the time of the first payment, if any."""
    # Lead times are local, payment times are UTC.
    created = shift_minutes(F.col("created_at_ist"), -settings.ist_offset_minutes)
    known = leads.where("parent_service_id is not null").select(
        F.col("parent_service_id").alias("parent"), F.struct(created.alias("created"), "lead_id", "channel").alias("lead")
    )
    before = (F.col("customer_id") == F.col("parent")) & (F.col("lead.created") <= F.col("first_paid_at"))
    latest = customers.join(known, before, "left").groupBy(*customers.columns).agg(F.max("lead").alias("lead"))
    return latest.select(*customers.columns, "lead.channel")


def customer_lifetime_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Value and channel of every paying customer, with redelivered store events counted once."""
    events = load_source(spark, root, "subscription_events").distinct()
    app = app_payments(clean_subscription_events(stage_subscription_events(events)))
    payments = tutoring_payments(load_source(spark, root, "payments")).union(app)
    return with_acquisition_channel(customer_value(payments), lead_mart_job(spark, root))


# --- Reference SQL (DuckDB), over the sources and the lead mart as the table ``lead_mart`` -------------

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH paid AS (
  SELECT parent_service_id AS customer, 'tutoring' AS product, paid_on AS paid_at,
         coalesce(round((amount - CASE WHEN refund_flag THEN refund_amount ELSE 0 END) * currency_conversion_rate, 2), 0) AS usd
  FROM payments WHERE payment_id IN (SELECT payment_id FROM ({STAGED_PAYMENTS_SQL}))
  UNION ALL
  SELECT app_user_id, 'app', created_on, price_usd
  FROM ({CLEAN_SUBSCRIPTION_EVENTS_SQL.replace("FROM subscription_events", "FROM (SELECT DISTINCT * FROM subscription_events)")})
  WHERE event_type IN ('INITIAL_PURCHASE', 'RENEWAL') AND period_type <> 'TRIAL' AND price_usd > 0
),
customers AS (
  SELECT customer AS customer_id, count_if(product = 'tutoring') AS tutoring_payments,
         coalesce(sum(usd) FILTER (product = 'tutoring'), 0) AS tutoring_usd, count_if(product = 'app') AS app_payments,
         coalesce(sum(usd) FILTER (product = 'app'), 0) AS app_usd, sum(usd) AS value_usd, min(paid_at) AS first_paid_at
  FROM paid WHERE customer IS NOT NULL GROUP BY customer
)
SELECT c.*,
       (SELECT max(product) FROM paid WHERE customer = customer_id AND paid_at = first_paid_at) AS first_product,
       (SELECT channel FROM lead_mart WHERE parent_service_id = customer_id AND created_at_ist - INTERVAL 330 MINUTE <= first_paid_at
        ORDER BY created_at_ist DESC, lead_id DESC, channel DESC NULLS LAST LIMIT 1) AS channel
FROM customers c
"""
