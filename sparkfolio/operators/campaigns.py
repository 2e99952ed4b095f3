"""What browsing in the app brings the shops, and whom to contact with which
offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.operators.funnel import dedup_events
from sparkfolio.operators.retail import grouped_quantiles, product_pairs
from sparkfolio.session import materialize

DAY = 86_400_000_000  # microseconds

# What a campaign wants of each segment's patrons.
GOALS = {"VIP": "retain", "Potential": "buy more often", "Dormant": "reactivate", "At risk": "special offer"}


def view_to_purchase(events: DataFrame, fact: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Per product viewed in the app: viewers, buyers, conversion_pct,
    purchases, sales_vnd and median_hours.

    A sale follows the same patron's latest earlier view of the product, if
    that is at most ``days`` old. ``events`` has canonical steps and
    product_id. Views and sales meet per patron, product and period of
    ``days``, so a patron with very many events is dealt out; a view also
    goes to the next period, where its last followers may lie.
    """
    listed = F.broadcast(products.select("product_id"))  # the fixed product list
    views = (dedup_events(events).filter("step = 'ViewProduct'").join(listed, "product_id", "left_semi")
             .select("user_id", "product_id", F.unix_micros("event_ts").alias("at")).distinct())
    views = materialize(views, "views")
    period = F.floor(F.col("at") / (days * DAY))
    seen = views.select("user_id", "product_id", "at", F.explode(F.array(period, period + 1)).alias("period"), F.col("at").alias("viewed"),
                        F.lit(None).cast("bigint").alias("sales_vnd"))
    sold = fact.filter("patron_id is not null").withColumn("at", F.unix_micros("ordered_at")).select(
        F.col("patron_id").alias("user_id"), "product_id", "at", period.alias("period"), F.lit(None).cast("bigint").alias("viewed"), "sales_vnd")
    earlier = Window.partitionBy("user_id", "product_id", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    follows = materialize(
        seen.union(sold).withColumn("last_view", F.max("viewed").over(earlier))
        .filter((F.col("viewed").isNull()) & (F.col("at") - F.col("last_view") <= days * DAY))
        .select("user_id", "product_id", "sales_vnd", ((F.col("at") - F.col("last_view")) / 3_600_000_000).alias("hours")), "follows")
    bought = follows.groupBy("product_id").agg(F.count_distinct("user_id").alias("buyers"), F.count("*").alias("purchases"), F.sum("sales_vnd").alias("sales_vnd"))
    median = grouped_quantiles(follows, ["product_id"], "hours", [0.5]).select("product_id", F.col("quantiles")[0].alias("median_hours"))
    viewed = views.groupBy("product_id").agg(F.count_distinct("user_id").alias("viewers"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return viewed.join(bought, "product_id", "left").join(median, "product_id", "left").select(
        "product_id", "viewers", none("buyers").alias("buyers"), (100 * none("buyers") / F.col("viewers")).alias("conversion_pct"),
        none("purchases").alias("purchases"), none("sales_vnd").alias("sales_vnd"), "median_hours")


def campaign_list(scores: DataFrame, fact: DataFrame, patrons: DataFrame, products: DataFrame) -> DataFrame:
    """Patrons of the segments in GOALS who can be reached by phone or e-mail,
    with the product they buy most and an offer.

    The offer is the active product they never bought that most often shares
    a receipt with one of theirs; null if there is none. ``patrons`` are
    cleaned. Ties take the smaller product_id.
    """
    pairs = materialize(product_pairs(fact), "pairs")
    both = pairs.select("product_a", "product_b", "confidence_ab").union(pairs.select("product_b", "product_a", "confidence_ba")).toDF("given", "offer", "confidence")
    active = both.join(products.filter("active").select(F.col("product_id").alias("offer")), "offer", "left_semi")
    choice = F.struct("confidence", (-F.col("offer")).alias("minus_id"))
    # One row that holds all pairs of the fixed product list.
    offers = active.groupBy("given").agg(F.sort_array(F.collect_list(choice), asc=False).alias("choices")).agg(
        F.map_from_entries(F.collect_list(F.struct("given", "choices"))).alias("offers"))
    bought = fact.filter("patron_id is not null").groupBy("patron_id", "product_id").agg(F.sum("quantity").alias("quantity"))
    held = bought.groupBy("patron_id").agg(F.collect_list("product_id").alias("held"),
                                           F.max(F.struct("quantity", (-F.col("product_id")).alias("minus_id"))).alias("most"))
    best = F.array_max(F.transform("held", lambda given: F.get(
        F.filter(F.col("offers")[given], lambda c: ~F.array_contains("held", -c["minus_id"])), F.lit(0))))
    goal = F.create_map(*(F.lit(x) for pair in GOALS.items() for x in pair))[F.col("segment")]
    reachable = patrons.filter("phone <> '' or email <> ''").select("patron_id", "full_name", "phone", "email")
    return (scores.select("patron_id", "segment", goal.alias("goal")).filter("goal is not null").join(reachable, "patron_id").join(held, "patron_id")
            .join(F.broadcast(offers), F.lit(True))
            .select("patron_id", "segment", "goal", "full_name", "phone", "email", (-F.col("most.minus_id")).alias("favourite_id"),
                    (-best["minus_id"]).alias("offer_id")))
