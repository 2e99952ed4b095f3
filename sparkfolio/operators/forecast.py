"""Daily sales of each shop, forecast by weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfolio.functions import canon
from sparkfolio.session import materialize

HORIZON = 28  # days
WEEKS = 8  # that a forecast rests on


def forecast_sales(fact: DataFrame, horizon: int = HORIZON, weeks: int = WEEKS) -> DataFrame:
    """Expected sales of each shop on each of the next ``horizon`` days, and
    a back-test over the last ones: shop_id, day, kind ('backtest' or
    'forecast'), actual_vnd, forecast_vnd.

    A day is forecast by the shop's median sales on that weekday in the last
    ``weeks`` weeks that it was open, so one unusual day changes little; the back-test only uses days before its
    own. Days without sales count as 0, and so does a shop without history.
    """
    daily = materialize(fact.groupBy("shop_id", canon.utc_date(F.col("ordered_at")).alias("day")).agg(F.sum("sales_vnd").alias("actual_vnd")), "daily-sales")
    last = daily.agg(F.max("day").alias("last"))
    shops = daily.groupBy("shop_id").agg(F.min("day").alias("opened")).join(F.broadcast(last), F.lit(True))  # one row per shop
    days = F.explode(F.sequence(F.date_sub("last", horizon - 1), F.date_add("last", horizon)))
    wanted = shops.select("shop_id", "opened", "last", days.alias("day")).withColumn(
        "known", F.when(F.col("day") <= F.col("last"), F.date_sub("last", horizon)).otherwise(F.col("last")))
    # The same weekday in each of the last weeks that are known.
    latest = F.date_sub("known", F.pmod(F.datediff("known", "day"), F.lit(7)))
    past = wanted.select("shop_id", "day", "opened", F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.date_sub(latest, 7 * w))).alias("then"))
    sales = daily.select("shop_id", F.col("day").alias("then"), F.col("actual_vnd").alias("sold"))
    usual = past.filter("then >= opened").join(sales, ["shop_id", "then"], "left").groupBy("shop_id", "day").agg(
        F.median(F.coalesce("sold", F.lit(0))).alias("usual"))
    ahead = F.col("day") > F.col("last")
    return wanted.join(usual, ["shop_id", "day"], "left").join(daily, ["shop_id", "day"], "left").select(
        "shop_id", "day", F.when(ahead, "forecast").otherwise("backtest").alias("kind"),
        F.when(~ahead, F.coalesce("actual_vnd", F.lit(0))).alias("actual_vnd"),
        F.greatest(F.lit(0), F.round(F.coalesce("usual", F.lit(0.0)))).cast("bigint").alias("forecast_vnd"))
