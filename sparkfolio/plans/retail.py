"""Coffee-chain retail jobs: receipt state, sales fact, dashboard data, RFM.

Each ``(spark, base)`` function reads the tables under ``base`` and returns
one result; the write steps (``write_*``) take an output folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions import canon
from sparkfolio.operators import campaigns, forecast, retail
from sparkfolio.plans.publish import committed_versions, publish, read_published, write_table
from sparkfolio.session import materialize
from sparkfolio.sources.tables import Tables


def fact_and_quarantine(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base)
    return retail.sales_fact(t.receipts, t.receipt_lines, t.products, t.shops, t.patrons)


def sales_fact(spark: SparkSession, base: str) -> DataFrame:
    return fact_and_quarantine(spark, base)[0]


def sales_lines(spark: SparkSession, base: str) -> DataFrame:
    """The fact without patron attributes, for figures that don't use them."""
    t = Tables(spark, base)
    return retail.paid_lines(retail.keyed_lines(t.receipts, t.receipt_lines, t.products), t.shops)


def sales_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Order lines that the sales fact rejects, with the reason."""
    return fact_and_quarantine(spark, base)[1]


def product_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Products bought together on one receipt."""
    return retail.product_pairs(sales_lines(spark, base))


def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected sales of each shop in the next four weeks, with a back-test."""
    return forecast.forecast_sales(sales_lines(spark, base))


def campaign_list(spark: SparkSession, base: str) -> DataFrame:
    """Whom to contact in each segment's campaign, and what to offer."""
    t = Tables(spark, base)
    fact = materialize(sales_lines(spark, base), "sales-lines")
    scores = retail.rfm_scores(materialize(retail.rfm_metrics(fact), "rfm"))
    return campaigns.campaign_list(scores, fact, retail.clean_patrons(t.patrons), t.products)


def sales_fact_build(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Build the fact, write it (by month) and the line quarantine, and
    return the written fact."""
    from sparkfolio.session import scratch_path
    return write_sales_fact(spark, base, out_dir or scratch_path(spark, "sales-fact"))


def write_sales_fact(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the fact (partitioned by month) and the line quarantine, both
    from one run of the line join."""
    t = Tables(spark, base)
    keyed = materialize(retail.keyed_lines(t.receipts, t.receipt_lines, t.products), "keyed-lines")
    fact = retail.with_patron(retail.paid_lines(keyed, t.shops), t.patrons).select(*retail.FACT_COLUMNS)
    quarantine = retail.rejected_lines(keyed)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return write_table(retail.with_month(fact), "sales-fact", f"{out_dir}/fact", ["month"]).drop("month")


def receipt_current(spark: SparkSession, base: str) -> DataFrame:
    return retail.current_receipts(Tables(spark, base).receipts)


def upsert_receipts(batch: DataFrame, table_dir: str) -> int:
    """Merge one batch of the change feed into the keyed current-state table.

    The new state is the latest version per receipt_id over the committed
    state and the batch, published as a whole new version. Re-delivered
    batches and exact repeats leave the state unchanged; a run stopped
    before its commit leaves an uncommitted folder that the retry replaces.
    """
    spark = batch.sparkSession
    incoming = retail.normalise_receipts(batch.select(*retail.RECEIPT_COLS))
    if committed_versions(spark, table_dir):
        incoming = read_published(spark, table_dir).select(*retail.RECEIPT_COLS).unionByName(incoming)
    return publish(retail.current_receipts(incoming), table_dir)


def receipt_upsert(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Feed the receipts into the current-state table one ingestion month at
    a time (the order the feed arrives in) and return the final state."""
    from sparkfolio.session import scratch_path
    table_dir = table_dir or scratch_path(spark, "receipt-state")
    feed = Tables(spark, base).receipts.withColumn("_batch", canon.utc_month(F.col("ingested_at")))
    batches = sorted((r[0] for r in feed.select("_batch").distinct().collect()), key=lambda m: (m is None, str(m)))
    for b in batches:
        upsert_receipts(feed.filter(F.col("_batch").eqNullSafe(F.lit(b))).drop("_batch"), table_dir)
    return read_published(spark, table_dir).select(*retail.RECEIPT_COLS)


def sales_kpis(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    return retail.sales_kpis(retail.with_month(sales_lines(spark, base)), where)


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return retail.monthly_trend(sales_lines(spark, base))


def channel_share(spark: SparkSession, base: str) -> DataFrame:
    return retail.channel_share(sales_lines(spark, base))


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    return retail.product_performance(sales_lines(spark, base))


def decomposition_tree(spark: SparkSession, base: str) -> DataFrame:
    return retail.decomposition_tree(sales_fact(spark, base))


def channel_category_matrix(spark: SparkSession, base: str) -> DataFrame:
    return retail.channel_category_matrix(sales_lines(spark, base))


def category_leaders(spark: SparkSession, base: str) -> DataFrame:
    return retail.category_leaders(sales_lines(spark, base))


def dashboard_aggregate(spark: SparkSession, base: str) -> DataFrame:
    return retail.dashboard_aggregate(sales_fact(spark, base))


def sales_dashboard_refresh(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild the fact and its aggregate and publish both as a new version
    of the dashboard; readers switch to it only once it is complete. The fact
    of version n is in ``_fact/v=n``."""
    from sparkfolio.session import scratch_path
    table_dir = table_dir or scratch_path(spark, "sales-dashboard")
    version = max(committed_versions(spark, table_dir), default=0) + 1
    fact = write_sales_fact(spark, base, f"{table_dir}/_fact/v={version}")
    publish(retail.dashboard_aggregate(fact), table_dir)
    return read_published(spark, table_dir)


def rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    # The metrics are read for the cuts and again for the scores.
    return retail.rfm_scores(materialize(retail.rfm_metrics(materialize(sales_lines(spark, base), "sales-lines")), "rfm"))


def rfm_segment_moves(spark: SparkSession, base: str) -> DataFrame:
    """How patrons move between segments from month to month."""
    return retail.rfm_segment_moves(sales_lines(spark, base))


def rfm_segmentation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Score and segment buying patrons and write the per-patron table."""
    return write_table(rfm_scores(spark, base), "rfm-segments", out_dir)


def rfm_segment_summary(spark: SparkSession, base: str) -> DataFrame:
    return retail.rfm_segment_summary(rfm_scores(spark, base))


def patron_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned patron dimension."""
    return write_table(retail.clean_patrons(Tables(spark, base).patrons), "patrons-clean", out_dir)


# --- reference SQL (DuckDB, tables registered as views under their names) ---

# Current receipt versions with canonical channel and payment.
RECEIPT_CURRENT_SQL = """
SELECT receipt_id, patron_id, shop_id,
  CASE replace(replace(lower(trim(channel)), '-', ''), ' ', '')
    WHEN 'takeaway' THEN 'Take-away' WHEN 'instore' THEN 'In-store' WHEN 'delivery' THEN 'Delivery' END AS channel,
  CASE replace(replace(lower(trim(payment_method)), '-', ''), ' ', '')
    WHEN 'cash' THEN 'Cash' WHEN 'card' THEN 'Card' WHEN 'ewallet' THEN 'E-wallet' WHEN 'voucher' THEN 'Voucher' END
    AS payment_method,
  status, ordered_at, updated_at, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY updated_at DESC) AS rn FROM receipts)
WHERE rn = 1
"""

# Lines of current paid receipts with sales, cost and profit.
SALES_FACT_SQL = f"""
WITH cur AS ({RECEIPT_CURRENT_SQL}),
lines AS (SELECT DISTINCT * FROM receipt_lines)
SELECT l.receipt_id, l.line_no, c.ordered_at, c.shop_id, s.shop_name, c.channel,
  coalesce(c.payment_method, 'Unknown') AS payment_method, c.patron_id,
  CASE lower(trim(p.tier)) WHEN 'silver' THEN 'Silver' WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' END AS tier,
  CASE WHEN lower(trim(p.gender)) IN ('male', 'm', 'nam') THEN 'Male'
       WHEN lower(trim(p.gender)) IN ('female', 'f', 'nữ') THEN 'Female' END AS gender,
  l.product_id, pr.product_name, pr.category, l.quantity,
  coalesce(l.unit_price_vnd, pr.unit_price_vnd) AS unit_price_vnd,
  round(l.quantity::DECIMAL(12,0) * coalesce(l.unit_price_vnd, pr.unit_price_vnd)::DECIMAL(18,0)
        * (1 - coalesce(l.discount_pct, 0)::DECIMAL(10,6)), 0)::BIGINT AS sales_vnd,
  (l.quantity * pr.unit_cost_vnd)::BIGINT AS cost_vnd
FROM lines l
JOIN cur c ON c.receipt_id = l.receipt_id AND c.status = 'paid'
JOIN products pr ON pr.product_id = l.product_id
LEFT JOIN shops s ON s.shop_id = c.shop_id
LEFT JOIN patrons p ON p.patron_id = c.patron_id
WHERE l.quantity > 0
"""

SALES_KPIS_SQL = f"""
SELECT count(DISTINCT shop_id)::BIGINT AS stores, count(DISTINCT receipt_id)::BIGINT AS orders,
  sum(sales_vnd)::BIGINT AS sales_vnd, sum(sales_vnd - cost_vnd)::BIGINT AS profit_vnd,
  sum(quantity)::BIGINT AS quantity
FROM ({SALES_FACT_SQL})
"""

CHANNEL_SHARE_SQL = f"""
SELECT channel, sum(sales_vnd)::BIGINT AS sales_vnd,
  100.0 * sum(sales_vnd) / sum(sum(sales_vnd)) OVER () AS share_pct
FROM ({SALES_FACT_SQL}) GROUP BY channel
"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
  sum(quantity)::BIGINT AS quantity, sum(sales_vnd)::BIGINT AS sales_vnd,
  sum(sales_vnd - cost_vnd)::BIGINT AS profit_vnd
FROM ({SALES_FACT_SQL}) GROUP BY product_id
"""

MONTHLY_TREND_SQL = f"""
WITH m AS (
  SELECT date_trunc('month', (ordered_at AT TIME ZONE 'UTC'))::DATE AS month, sum(sales_vnd)::BIGINT AS sales_vnd,
    sum(quantity)::BIGINT AS quantity, count(DISTINCT receipt_id)::BIGINT AS orders
  FROM ({SALES_FACT_SQL}) GROUP BY 1)
SELECT m.month, m.sales_vnd, m.quantity, m.orders,
  CASE WHEN p.sales_vnd <> 0 THEN 100.0 * (m.sales_vnd - p.sales_vnd) / p.sales_vnd END AS sales_change_pct
FROM m LEFT JOIN m p ON p.month = (m.month - INTERVAL 1 MONTH)::DATE
"""

CATEGORY_LEADERS_SQL = f"""
WITH c AS (SELECT category, sum(sales_vnd)::BIGINT AS sales_vnd, sum(sales_vnd - cost_vnd)::BIGINT AS profit_vnd
           FROM ({SALES_FACT_SQL}) GROUP BY category)
SELECT category, sales_vnd, profit_vnd,
  CASE WHEN sales_vnd <> 0 THEN 100.0 * profit_vnd / sales_vnd END AS margin_pct,
  rank() OVER (ORDER BY sales_vnd DESC)::INT AS sales_rank,
  rank() OVER (ORDER BY CASE WHEN sales_vnd <> 0 THEN 100.0 * profit_vnd / sales_vnd END DESC NULLS LAST)::INT
    AS margin_rank
FROM c
"""

CHANNEL_CATEGORY_MATRIX_SQL = f"""
WITH f AS ({SALES_FACT_SQL}),
r AS (SELECT category,
        coalesce(sum(sales_vnd) FILTER (WHERE channel = 'Delivery'), 0)::BIGINT AS delivery_vnd,
        coalesce(sum(sales_vnd) FILTER (WHERE channel = 'In-store'), 0)::BIGINT AS in_store_vnd,
        coalesce(sum(sales_vnd) FILTER (WHERE channel = 'Take-away'), 0)::BIGINT AS take_away_vnd
      FROM f GROUP BY category)
SELECT category, delivery_vnd, in_store_vnd, take_away_vnd,
  (delivery_vnd + in_store_vnd + take_away_vnd)::BIGINT AS total_vnd FROM r
UNION ALL
SELECT 'Total', sum(delivery_vnd)::BIGINT, sum(in_store_vnd)::BIGINT, sum(take_away_vnd)::BIGINT,
  sum(delivery_vnd + in_store_vnd + take_away_vnd)::BIGINT FROM r
"""
