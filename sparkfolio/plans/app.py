"""Loyalty-app jobs: funnels, sessions, user activity, conversion, buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.operators import campaigns, funnel, retail
from sparkfolio.plans.retail import sales_lines
from sparkfolio.sources.tables import Tables
from sparkfolio.streaming.jobs import clean_events


def app_funnel_report(spark: SparkSession, base: str) -> DataFrame:
    return funnel.app_funnel(Tables(spark, base).app_events)


def funnel_by_day(spark: SparkSession, base: str) -> DataFrame:
    return funnel.funnel_by_day(Tables(spark, base).app_events)


def session_depth(spark: SparkSession, base: str) -> DataFrame:
    return funnel.session_depth(Tables(spark, base).app_events)


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return funnel.user_activity(Tables(spark, base).app_events)


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Sessions that filled a cart and never paid."""
    return funnel.abandoned_carts(clean_events(Tables(spark, base).app_events))


def view_to_purchase(spark: SparkSession, base: str) -> DataFrame:
    """Products viewed in the app and bought within a week."""
    t = Tables(spark, base)
    return campaigns.view_to_purchase(clean_events(t.app_events), sales_lines(spark, base), t.products)


def conversion_kpis(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return funnel.conversion_kpis(t.patrons, t.app_events)


def buyers_by_tier(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return funnel.buyers_by_tier(retail.clean_patrons(t.patrons), t.app_events)


def approx_daily_active_users(spark: SparkSession, base: str) -> DataFrame:
    return funnel.daily_active_users(Tables(spark, base).app_events)


# --- reference SQL (DuckDB, tables registered as views under their names) ---

# Ordered funnel: each step's earliest event strictly after the previous step.
APP_FUNNEL_REPORT_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, event_ts AS ts,
    CASE replace(lower(trim(step)), '_', '') WHEN 'login' THEN 1 WHEN 'viewproduct' THEN 2
      WHEN 'addtocart' THEN 3 WHEN 'checkout' THEN 4 WHEN 'payment' THEN 5 END AS s
  FROM (SELECT DISTINCT ON (event_id) * FROM app_events)),
t1 AS (SELECT user_id, min(ts) AS t FROM e WHERE s = 1 GROUP BY user_id),
t2 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN t1 USING (user_id) WHERE e.s = 2 AND e.ts > t1.t GROUP BY 1),
t3 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN t2 USING (user_id) WHERE e.s = 3 AND e.ts > t2.t GROUP BY 1),
t4 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN t3 USING (user_id) WHERE e.s = 4 AND e.ts > t3.t GROUP BY 1),
t5 AS (SELECT e.user_id, min(e.ts) AS t FROM e JOIN t4 USING (user_id) WHERE e.s = 5 AND e.ts > t4.t GROUP BY 1),
c AS (
  SELECT 1 AS step_no, 'Login' AS step, (SELECT count(*) FROM t1) AS users
  UNION ALL SELECT 2, 'ViewProduct', (SELECT count(*) FROM t2)
  UNION ALL SELECT 3, 'AddToCart', (SELECT count(*) FROM t3)
  UNION ALL SELECT 4, 'Checkout', (SELECT count(*) FROM t4)
  UNION ALL SELECT 5, 'Payment', (SELECT count(*) FROM t5))
SELECT step_no::INT AS step_no, step, users::BIGINT AS users,
  CASE WHEN first_value(users) OVER w > 0 THEN 100.0 * users / first_value(users) OVER w END AS pct_of_first,
  CASE WHEN step_no > 1 AND lag(users) OVER w > 0 THEN 100.0 * (1 - users / lag(users) OVER w) END AS dropoff_pct
FROM c WINDOW w AS (ORDER BY step_no)
"""
