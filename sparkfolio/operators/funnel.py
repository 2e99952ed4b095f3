"""Ordered app funnels, sessions and per-user activity.

The reach rule is sequential: step 1 is reached at a unit's earliest login,
step k at the earliest step-k event strictly after step k-1 was reached.
Each step is one aggregate of ``min(ts)`` over the step's events joined to
the previous step's per-unit reach time. ``min`` aggregates partially on
the map side. The joins deal a unit's events out by a salt taken from their
time, and repeat its single reach row for each salt, so a unit holding a tenth
of all events (a hot demo account) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.functions import canon

N_STEPS = len(canon.FUNNEL_STEPS)
SALTS = 16  # tasks over which one unit's events are dealt


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id (re-deliveries are equal copies)."""
    return events.dropDuplicates(["event_id"])


def with_step_no(events: DataFrame) -> DataFrame:
    return events.withColumn("step_no", canon.funnel_step_no(F.col("step")))


def funnel_reach(events: DataFrame, unit: list[str], ts: str = "event_ts", n_steps: int = N_STEPS) -> DataFrame:
    """Per unit: t1..tn, the time each funnel step was reached (null if not).

    ``events`` must carry ``step_no``. Event times per (unit, step) are
    deduplicated first, which also shrinks a hot unit before any join.
    """
    ev = events.filter(F.col("step_no").isNotNull()).select(*unit, "step_no", F.col(ts).alias("_ts")).distinct()
    # Every step re-reads these rows: write them once to the shared folder.
    from sparkfolio.session import materialize
    ev = materialize(ev.withColumn("_salt", F.pmod(F.xxhash64("_ts"), F.lit(SALTS)).cast("int")), "funnel-events")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    reach = ev.filter(F.col("step_no") == 1).groupBy(*unit).agg(F.min("_ts").alias("t1"))
    for k in range(2, n_steps + 1):
        prev = f"t{k - 1}"
        nxt = (ev.filter(F.col("step_no") == k)
               .join(reach.filter(F.col(prev).isNotNull()).select(*unit, prev, salts), [*unit, "_salt"])
               .filter(F.col("_ts") > F.col(prev))
               .groupBy(*unit).agg(F.min("_ts").alias(f"t{k}")))
        reach = reach.join(nxt, unit, "left")
    return reach


def depth_column(n_steps: int = N_STEPS):
    d = F.lit(0)
    for k in range(1, n_steps + 1):
        d = F.when(F.col(f"t{k}").isNotNull(), F.lit(k)).otherwise(d)
    return d.cast("int")


def funnel_counts(reach: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Units reaching each step, one row per (by..., step_no)."""
    by = by or []
    aggs = [F.count(F.col(f"t{k}")).alias(f"n{k}") for k in range(1, N_STEPS + 1)]
    g = reach.groupBy(*by).agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(k).alias("step_no"), F.lit(s).alias("step"), F.col(f"n{k}").alias("users"))
        for k, s in enumerate(canon.FUNNEL_STEPS, start=1)
    ]))
    return g.select(*by, rows.alias("r")).select(*by, F.col("r.step_no").cast("int").alias("step_no"),
                                                 "r.step", F.col("r.users").cast("bigint").alias("users"))


def funnel_report(counts: DataFrame) -> DataFrame:
    """Add share of step one and drop-off from the previous step."""
    # Five rows: step one and the previous step come from windows over them.
    w = Window.orderBy("step_no")
    out = counts.withColumns({
        "_first": F.first("users").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "_prev": F.lag("users").over(w),
    })
    return out.select(
        "step_no", "step", "users",
        F.when(F.col("_first") > 0, F.col("users") * 100.0 / F.col("_first")).cast("double").alias("pct_of_first"),
        F.when((F.col("step_no") > 1) & (F.col("_prev") > 0), (1 - F.col("users") / F.col("_prev")) * 100.0)
        .cast("double").alias("dropoff_pct"),
    )


def app_funnel(events: DataFrame) -> DataFrame:
    reach = funnel_reach(with_step_no(dedup_events(events)), ["user_id"])
    return funnel_report(funnel_counts(reach)).orderBy("step_no")


def funnel_by_day(events: DataFrame) -> DataFrame:
    ev = with_step_no(dedup_events(events)).withColumn("day", canon.utc_date(F.col("event_ts")))
    reach = funnel_reach(ev, ["user_id", "day"])
    return funnel_counts(reach.filter(F.col("t1").isNotNull()), ["day"]).select("day", "step_no", "step", "users")


def depth_after(start: int, steps: Column) -> Column:
    """Depth after one more stretch of time, if it was ``start`` before.
    ``steps`` are the stretch's (ts, step_no) in order."""
    def follow(at: Column, event: Column) -> Column:
        next_step = (event["step_no"] == at["depth"] + 1) & (at["ts"].isNull() | (event["ts"] > at["ts"]))
        return F.when(next_step, F.struct(event["step_no"].alias("depth"), event["ts"].alias("ts"))).otherwise(at)

    before = F.struct(F.lit(start).alias("depth"), F.lit(None).cast("timestamp").alias("ts"))
    return F.aggregate(steps, before, follow, lambda at: at["depth"])


def session_depth(events: DataFrame) -> DataFrame:
    """Per session: user, span, events and depth. Each day of a session is
    reduced to the depth that follows from every depth before it, so a session
    that goes on for long never lies whole in one task."""
    ev = with_step_no(dedup_events(events)).withColumn("_day", canon.utc_date(F.col("event_ts")))
    step = F.when(F.col("step_no").isNotNull(), F.struct(F.col("event_ts").alias("ts"), "step_no"))
    days = ev.groupBy("session_id", "_day").agg(
        F.min("user_id").alias("user_id"), F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_set(step)).alias("_steps"))
    days = days.withColumn("_after", F.array(*[depth_after(k, F.col("_steps")) for k in range(N_STEPS + 1)])).drop("_steps")
    follow = F.aggregate(F.array_sort(F.collect_list(F.struct("_day", "_after"))), F.lit(0), lambda depth, day: F.get(day["_after"], depth))
    return days.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("events").cast("bigint").alias("events"), follow.cast("int").alias("depth"))


def user_activity(events: DataFrame) -> DataFrame:
    ev = with_step_no(dedup_events(events)).withColumn("_day", canon.utc_date(F.col("event_ts")))
    stats = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("session_id").cast("bigint").alias("sessions"),
        F.count_distinct("_day").cast("int").alias("active_days"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.count_if(F.col("step_no") == N_STEPS).cast("bigint").alias("payments"),
    )
    reach = funnel_reach(ev, ["user_id"])
    return stats.join(reach, "user_id", "left").select(
        "user_id", "events", "sessions", "active_days", "first_ts", "last_ts",
        depth_column().alias("max_depth"), "payments")


def daily_user_bitmaps(events: DataFrame) -> DataFrame:
    """(day, bucket, users, buyers): who was active and who paid on each UTC
    day, as exact bitmaps of user ids.

    Bitmaps of any days can be merged, so one small table answers for every
    period; each covers 32,768 neighbouring ids. Re-delivered events change
    nothing. Events without a user are left out.
    """
    ev = with_step_no(events).filter(F.col("user_id").isNotNull())
    place = F.bitmap_bit_position("user_id")
    return ev.groupBy(canon.utc_date(F.col("event_ts")).alias("day"), F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(place).alias("users"),
        F.bitmap_construct_agg(F.when(F.col("step_no") == N_STEPS, place)).alias("buyers"))


def period_users(bitmaps: DataFrame) -> DataFrame:
    """(active_users, buyers): distinct users over the given days."""
    merged = bitmaps.groupBy("bucket").agg(F.bitmap_or_agg("users").alias("users"), F.bitmap_or_agg("buyers").alias("buyers"))
    total = lambda c: F.coalesce(F.sum(F.bitmap_count(c)), F.lit(0)).cast("bigint")
    return merged.agg(total("users").alias("active_users"), total("buyers").alias("buyers"))


def conversion_kpis(patrons: DataFrame, events: DataFrame) -> DataFrame:
    users = patrons.agg(F.count_distinct("patron_id").alias("app_users")).first()["app_users"]
    return period_users(daily_user_bitmaps(events)).select(
        F.lit(users).cast("bigint").alias("app_users"), "active_users", "buyers",
        F.when(F.lit(users) > 0, F.col("buyers") * 100.0 / F.lit(users)).cast("double").alias("conversion_pct"))


def buyers_by_tier(clean_patrons: DataFrame, events: DataFrame) -> DataFrame:
    buyers = with_step_no(events).filter(F.col("step_no") == N_STEPS).select("user_id").distinct()
    tiers = clean_patrons.select(F.col("patron_id").alias("user_id"), "tier")
    t = buyers.join(tiers, "user_id", "left").withColumn("tier", F.coalesce("tier", F.lit("Unknown")))
    g = t.groupBy("tier").agg(F.count(F.lit(1)).cast("bigint").alias("buyers"))
    # At most four tier rows.
    g = g.withColumn("_t", F.sum("buyers").over(Window.partitionBy()))
    return g.select(
        "tier", "buyers", (F.col("buyers") * 100.0 / F.col("_t")).cast("double").alias("share_pct"))


def daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users (HyperLogLog++) and exact distinct events per UTC day."""
    ev = events.select(canon.utc_date(F.col("event_ts")).alias("day"), "user_id", "event_id")
    # Apart: in one aggregate, each event would carry a sketch of its own.
    users = ev.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users"))
    counts = ev.select(F.col("day").alias("_day"), "event_id").distinct().groupBy("_day").agg(
        F.count("event_id").cast("bigint").alias("events"))
    return users.join(counts, F.col("day").eqNullSafe(F.col("_day"))).select("day", "active_users", "events")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Sessions with an AddToCart and no Payment event: what was in the cart,
    and when the user paid afterwards, in any session.

    ``events`` has canonical steps, product_id and price. The next payment is
    looked for on the same day, and else among the first payments of the
    user's later days, so that a user with very many events is dealt out.
    """
    ev = dedup_events(events)
    added = F.col("step") == "AddToCart"
    carts = ev.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.max(F.when(added, F.col("event_ts"))).alias("added_at"),
        F.count_if(F.col("step") == "Payment").alias("_paid"), F.count_if(F.col("step") == "Checkout").alias("_checkouts"),
        F.array_sort(F.collect_set(F.when(added, F.col("product_id")))).alias("product_ids"),
        F.coalesce(F.sum(F.when(added, F.col("price"))), F.lit(0)).cast("bigint").alias("cart_vnd"),
    ).filter("added_at is not null and _paid = 0")
    payments = ev.filter("step = 'Payment'").select("user_id", F.col("event_ts").alias("at"), F.col("event_ts").alias("paid")).distinct()
    wanted = carts.select("user_id", F.col("added_at").alias("at"), F.lit(None).cast("timestamp").alias("paid")).distinct()
    both = payments.union(wanted).withColumn("_day", canon.utc_date(F.col("at")))
    same_day = Window.partitionBy("user_id", "_day").orderBy(F.unix_micros("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("user_id").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = both.groupBy("user_id", "_day").agg(F.min("paid").alias("_first")).select(
        "user_id", "_day", F.min("_first").over(later_days).alias("_next"))
    follow = (both.withColumn("_same", F.min("paid").over(same_day)).filter("paid is null").join(days, ["user_id", "_day"])
              .select("user_id", F.col("at").alias("added_at"), F.coalesce("_same", "_next").alias("paid_later_at")))
    return carts.join(follow, ["user_id", "added_at"], "left").select(
        "session_id", "user_id", F.when(F.col("_checkouts") > 0, "Checkout").otherwise("AddToCart").alias("last_step"),
        "added_at", "product_ids", "cart_vnd", "paid_later_at")
