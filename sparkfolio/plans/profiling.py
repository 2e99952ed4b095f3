"""Cross-table profiling jobs: approximate distinct counts and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfolio.operators import profile
from sparkfolio.sources.tables import Tables


def approx_distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profile.approx_distinct_profile(
        {"app_events": t.app_events, "receipts": t.receipts, "receipt_lines": t.receipt_lines})


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return profile.arrival_lateness({
        "receipts": (t.receipts.dropDuplicates(["receipt_id", "updated_at"]), "updated_at", "ingested_at"),
        "app_events": (t.app_events.dropDuplicates(["event_id"]), "event_ts", "received_at"),
        "stock_moves": (t.stock_moves.dropDuplicates(["move_id"]), "moved_at", "recorded_at"),
    })


# --- reference SQL (DuckDB, tables registered as views under their names) ---

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT 'receipts' AS source, (updated_at AT TIME ZONE 'UTC')::DATE AS day,
    greatest(epoch_us(ingested_at) - epoch_us(updated_at), 0) AS us
  FROM (SELECT DISTINCT ON (receipt_id, updated_at) * FROM receipts)
  UNION ALL
  SELECT 'app_events', (event_ts AT TIME ZONE 'UTC')::DATE, greatest(epoch_us(received_at) - epoch_us(event_ts), 0)
  FROM (SELECT DISTINCT ON (event_id) * FROM app_events)
  UNION ALL
  SELECT 'stock_moves', (moved_at AT TIME ZONE 'UTC')::DATE, greatest(epoch_us(recorded_at) - epoch_us(moved_at), 0)
  FROM (SELECT DISTINCT ON (move_id) * FROM stock_moves))
SELECT source, day, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE us > 3600000000)::BIGINT AS late_1h,
  count(*) FILTER (WHERE us > 86400000000)::BIGINT AS late_1d,
  count(*) FILTER (WHERE us > 604800000000)::BIGINT AS late_7d,
  (max(us) // 1000000)::BIGINT AS max_delay_s
FROM d GROUP BY source, day
"""
