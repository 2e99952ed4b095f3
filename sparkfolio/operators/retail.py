"""Retail analytics: current receipts, the sales fact, dashboard aggregates,
RFM scoring and patron cleaning.

The fact is built with equi-joins: order lines against current paid
receipts (a shuffle join on receipt_id, both sides large), then the fixed
shop and product dimensions broadcast, and patrons joined by whatever
strategy the planner's size estimate picks. Money is summed as whole VND
in ``bigint`` (and computed through ``decimal`` so half-up rounding is
exact).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfolio.functions import canon
from sparkfolio.functions.ordering import value_bucket
from sparkfolio.session import materialize

RECEIPT_COLS = ["receipt_id", "patron_id", "shop_id", "channel", "payment_method", "status",
                "ordered_at", "updated_at", "ingested_at"]


def latest_versions(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id: the version with the greatest updated_at.

    ``max_by`` aggregates partially on the map side, so re-delivered copies
    and older versions are dropped before the shuffle.
    """
    others = [c for c in RECEIPT_COLS if c != "receipt_id"]
    latest = receipts.groupBy("receipt_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col("updated_at")).alias("v"))
    return latest.select("receipt_id", *[F.col(f"v.{c}").alias(c) for c in others])


def normalise_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.withColumns({
        "channel": canon.channel(F.col("channel")),
        "payment_method": canon.payment(F.col("payment_method")),
    })


def current_receipts(receipts: DataFrame) -> DataFrame:
    """Current state of the receipt change feed, with canonical channel and
    payment. Order-independent: the result depends only on the set of rows."""
    return normalise_receipts(latest_versions(receipts)).select(*RECEIPT_COLS)


def clean_patrons(patrons: DataFrame) -> DataFrame:
    """Canonical names, gender, tier, phone and e-mail."""
    name = F.regexp_replace(F.trim(F.col("full_name")), r"(?U)\s+", " ")
    name = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    return patrons.select(
        "patron_id",
        F.initcap(F.lower(name)).alias("full_name"),
        canon.gender(F.col("gender")).alias("gender"),
        canon.tier(F.col("tier")).alias("tier"),
        F.regexp_replace(digits, r"^84", "0").alias("phone"),
        F.lower(F.trim(F.col("email"))).alias("email"),
        "joined_at", "home_shop_id",
    )


def line_sales(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity * price * (1 - discount), rounded half-up to whole VND."""
    gross = quantity.cast("decimal(12,0)") * unit_price.cast("decimal(18,0)")
    net = gross * (F.lit(1).cast("decimal(1,0)") - F.coalesce(discount, F.lit(0.0)).cast("decimal(10,6)"))
    return F.round(net, 0).cast("bigint")


def keyed_lines(receipts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with their current receipt and product, and the
    first ``reason`` to reject them: 'unknown_receipt', 'unknown_product' or
    'invalid_quantity' (0 or less); null for valid lines."""
    current = current_receipts(receipts).withColumnRenamed("status", "_status")
    known_products = products.select("product_id", "product_name", "category",
                                     F.col("unit_price_vnd").alias("_list_price"), "unit_cost_vnd",
                                     F.lit(True).alias("_known"))
    # A shuffle join on receipt_id (both sides are large), then the fixed product list (tens of rows).
    keyed = (lines.distinct().join(current, "receipt_id", "left")
             .join(F.broadcast(known_products), "product_id", "left"))
    return keyed.withColumn("reason", F.when(F.col("_status").isNull(), "unknown_receipt")
                            .when(F.col("_known").isNull(), "unknown_product")
                            .when(F.col("quantity") <= 0, "invalid_quantity"))


def rejected_lines(keyed: DataFrame) -> DataFrame:
    """Rejected lines as stored, with the reason."""
    return keyed.filter(F.col("reason").isNotNull()).select(
        "receipt_id", "line_no", "product_id", "quantity", "unit_price_vnd", "discount_pct", "note", "reason")


def with_patron(fact: DataFrame, patrons: DataFrame) -> DataFrame:
    """Add the patron's tier and gender. Guests have no patron; a salt deals
    their rows out, since equal keys, null ones too, go to one task."""
    known = clean_patrons(patrons).select("patron_id", "tier", "gender", F.lit(0).alias("_salt"))
    salt = F.when(F.col("patron_id").isNull(), F.pmod(F.xxhash64("receipt_id"), F.lit(4096)).cast("int")).otherwise(0)
    return fact.withColumn("_salt", salt).join(known, ["patron_id", "_salt"], "left").drop("_salt")


def paid_lines(keyed: DataFrame, shops: DataFrame) -> DataFrame:
    """Valid lines of paid receipts with sales, cost and profit. Lines of
    receipts that aren't currently paid are no sales."""
    # Shops are a fixed table of tens of rows.
    good = keyed.filter(F.col("reason").isNull() & (F.col("_status") == "paid")).join(
        F.broadcast(shops.select("shop_id", "shop_name")), "shop_id", "left")
    price = F.coalesce(F.col("unit_price_vnd"), F.col("_list_price"))
    sales = line_sales(F.col("quantity"), price, F.col("discount_pct"))
    cost = (F.col("quantity").cast("bigint") * F.col("unit_cost_vnd")).cast("bigint")
    return good.select(
        "receipt_id", "line_no", "ordered_at", "shop_id", "shop_name", "channel",
        F.coalesce(F.col("payment_method"), F.lit("Unknown")).alias("payment_method"),
        "patron_id", "product_id", "product_name", "category",
        F.col("quantity").cast("int"), price.cast("bigint").alias("unit_price_vnd"),
        sales.alias("sales_vnd"), cost.alias("cost_vnd"), (sales - cost).alias("profit_vnd"),
    )


FACT_COLUMNS = ["receipt_id", "line_no", "ordered_at", "shop_id", "shop_name", "channel", "payment_method", "patron_id",
                "tier", "gender", "product_id", "product_name", "category", "quantity", "unit_price_vnd", "sales_vnd",
                "cost_vnd", "profit_vnd"]


def sales_fact(receipts: DataFrame, lines: DataFrame, products: DataFrame, shops: DataFrame,
               patrons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact, quarantine) for the order lines of current paid receipts."""
    keyed = keyed_lines(receipts, lines, products)
    return with_patron(paid_lines(keyed, shops), patrons).select(*FACT_COLUMNS), rejected_lines(keyed)


def product_pairs(fact: DataFrame) -> DataFrame:
    """Products bought together: receipts that hold both, with support,
    confidence in both directions and lift.

    A receipt is reduced to its distinct products first, and their number is
    bounded by the product list, so a large receipt stays small here.
    """
    baskets = fact.groupBy("receipt_id").agg(F.array_sort(F.collect_set("product_id")).alias("held"))
    single = baskets.select(F.explode("held").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    pairs = (baskets.select("held", F.explode("held").alias("product_a"))
             .select("product_a", F.explode(F.filter("held", lambda b: b > F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts")))
    total = baskets.agg(F.count("*").alias("n"))
    # One row per product and a single total: small tables by construction.
    j = (pairs.join(F.broadcast(single.toDF("product_a", "n_a")), "product_a")
         .join(F.broadcast(single.toDF("product_b", "n_b")), "product_b").join(F.broadcast(total), F.lit(True)))
    n = F.col("receipts").cast("double")
    return j.select("product_a", "product_b", "receipts", (n / F.col("n")).alias("support"),
                    (n / F.col("n_a")).alias("confidence_ab"), (n / F.col("n_b")).alias("confidence_ba"),
                    (n * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


# --- dashboard aggregates ------------------------------------------------

def sales_kpis(fact: DataFrame, where: Column | None = None) -> DataFrame:
    f = fact if where is None else fact.filter(where)
    return f.agg(
        F.count_distinct("shop_id").cast("bigint").alias("stores"),
        F.count_distinct("receipt_id").cast("bigint").alias("orders"),
        F.sum("sales_vnd").cast("bigint").alias("sales_vnd"),
        F.sum("profit_vnd").cast("bigint").alias("profit_vnd"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("month", canon.utc_month(F.col("ordered_at")))


def monthly_trend(fact: DataFrame) -> DataFrame:
    m = with_month(fact).groupBy("month").agg(
        F.sum("sales_vnd").cast("bigint").alias("sales_vnd"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("receipt_id").cast("bigint").alias("orders"),
    )
    prev = m.select(F.add_months("month", 1).alias("month"), F.col("sales_vnd").alias("_prev"))
    # One row per month on each side: a tiny join.
    return m.join(F.broadcast(prev), "month", "left").select(
        "month", "sales_vnd", "quantity", "orders",
        F.when(F.col("_prev") != 0, (F.col("sales_vnd") - F.col("_prev")) * 100.0 / F.col("_prev"))
        .cast("double").alias("sales_change_pct"),
    )


def channel_share(fact: DataFrame) -> DataFrame:
    c = fact.groupBy("channel").agg(F.sum("sales_vnd").cast("bigint").alias("sales_vnd"))
    # One row per channel: the grand total is a window over a tiny table.
    c = c.withColumn("_t", F.sum("sales_vnd").over(Window.partitionBy()))
    return c.select(
        "channel", "sales_vnd",
        F.when(F.col("_t") != 0, F.col("sales_vnd") * 100.0 / F.col("_t")).cast("double").alias("share_pct"))


def product_performance(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"), F.first("category").alias("category"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_vnd").cast("bigint").alias("sales_vnd"),
        F.sum("profit_vnd").cast("bigint").alias("profit_vnd"),
    )


DECOMPOSITION_LEVELS = ["shop_name", "gender", "payment_method", "category", "product_name"]


def decomposition_tree(fact: DataFrame) -> DataFrame:
    """Rollup shop -> gender -> payment -> category -> product, with each
    node's rank among its siblings (ties share a rank).

    Lines are first added up to the leaves, of which there are few; only
    these are repeated for the levels above.
    """
    dims = DECOMPOSITION_LEVELS
    leaves = fact.withColumn("gender", F.coalesce(F.col("gender"), F.lit("Unknown"))).groupBy(*dims).agg(F.sum("sales_vnd").alias("sales_vnd"))
    r = leaves.rollup(*dims).agg(F.sum("sales_vnd").cast("bigint").alias("sales_vnd"),
                            F.grouping_id().alias("_gid"))
    n = len(dims)
    # grouping_id has bit (n-1-i) set when dims[i] is rolled up.
    level = F.lit(0)
    for i in range(n):
        level = level + F.when((F.col("_gid").bitwiseAND(1 << (n - 1 - i))) == 0, 1).otherwise(0)
    r = r.withColumn("level", level.cast("int"))
    parent = [F.when(F.col("level") > i + 1, F.col(d)) for i, d in enumerate(dims[:-1])]
    parent_key = F.concat_ws("\u0001", F.col("level").cast("string"),
                             *[F.coalesce(p, F.lit("\u0002")) for p in parent])
    # Siblings share a level and parent path; each group is one node's children.
    w = Window.partitionBy(parent_key).orderBy(F.col("sales_vnd").desc())
    return r.withColumn("rank_in_parent", F.rank().over(w).cast("int")).select(
        "level", *dims, "sales_vnd", "rank_in_parent")


CHANNEL_COLUMNS = {"Delivery": "delivery_vnd", "In-store": "in_store_vnd", "Take-away": "take_away_vnd"}


def channel_category_matrix(fact: DataFrame) -> DataFrame:
    p = fact.groupBy("category").pivot("channel", list(CHANNEL_COLUMNS)).agg(F.sum("sales_vnd"))
    p = p.select("category", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(v)
                               for k, v in CHANNEL_COLUMNS.items()])
    cols = list(CHANNEL_COLUMNS.values())
    p = p.withColumn("total_vnd", sum((F.col(c) for c in cols[1:]), F.col(cols[0])).cast("bigint"))
    total = p.agg(*[F.sum(c).cast("bigint").alias(c) for c in cols + ["total_vnd"]])
    return p.unionByName(total.select(F.lit("Total").alias("category"), *cols, "total_vnd"))


def category_leaders(fact: DataFrame) -> DataFrame:
    c = fact.groupBy("category").agg(F.sum("sales_vnd").cast("bigint").alias("sales_vnd"),
                                     F.sum("profit_vnd").cast("bigint").alias("profit_vnd"))
    c = c.withColumn("margin_pct", F.when(F.col("sales_vnd") != 0,
                                          F.col("profit_vnd") * 100.0 / F.col("sales_vnd")).cast("double"))
    # One row per product category (a fixed handful).
    return c.withColumns({
        "sales_rank": F.rank().over(Window.orderBy(F.col("sales_vnd").desc())).cast("int"),
        "margin_rank": F.rank().over(Window.orderBy(F.col("margin_pct").desc_nulls_last())).cast("int"),
    })


def dashboard_aggregate(fact: DataFrame) -> DataFrame:
    return with_month(fact).groupBy("month", "shop_id", "channel", "category").agg(
        F.first("shop_name").alias("shop_name"),
        F.count_distinct("receipt_id").cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sales_vnd").cast("bigint").alias("sales_vnd"),
        F.sum("profit_vnd").cast("bigint").alias("profit_vnd"),
    ).select("month", "shop_id", "shop_name", "channel", "category", "orders", "quantity", "sales_vnd", "profit_vnd")


# --- exact quantiles without a single-task buffer -------------------------

VALUES_IN_ORDER = 500_000  # distinct values that one task puts in order


def exact_quantiles(df: DataFrame, col: str, probs: list[float], buckets: int | None = None) -> list[float | None]:
    """Linearly interpolated quantiles at position p*(n-1), exactly.

    Rows are first counted per value, so a frequent value is one row from
    then on. The counts are split into value ranges, by default as many as
    keep VALUES_IN_ORDER of them in one, and only the ranges that hold a
    wanted position are put in order.
    """
    x = F.col(col).cast("double").alias("_x")
    counted = materialize(df.select(x).filter(F.col("_x").isNotNull()).groupBy("_x").agg(F.count("*").alias("_n")), "value-counts")
    buckets = buckets or 1 + counted.count() // VALUES_IN_ORDER
    ranged = value_bucket(counted, "_x", "_b", buckets, rel_err=1 / (4 * buckets))
    held = sorted(tuple(r) for r in ranged.groupBy("_b").agg(F.sum("_n")).collect())  # one row per range
    n = sum(count for _, count in held)
    if n == 0:
        return [None for _ in probs]
    lows = [int(p * (n - 1)) for p in probs]
    wanted = {}  # position from 0 -> its range and its place there
    for position in {*lows, *(min(low + 1, n - 1) for low in lows)}:
        before = 0
        for bucket, count in held:
            if position < before + count:
                wanted[position] = (bucket, position - before)
                break
            before += count
    up_to = F.sum("_n").over(Window.partitionBy("_b").orderBy("_x"))
    found = ranged.filter(F.col("_b").isin(sorted({b for b, _ in wanted.values()}))).withColumn("_up_to", up_to).agg(
        *[F.min(F.when((F.col("_b") == b) & (F.col("_up_to") > place), F.col("_x"))) for b, place in wanted.values()]).first()
    value = dict(zip(wanted, found))
    return [value[low] + (value[min(low + 1, n - 1)] - value[low]) * (p * (n - 1) - low) for p, low in zip(probs, lows)]


def grouped_quantiles(df: DataFrame, group: list[str], col: str, probs: list[float], buckets: int | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``col`` in every group at once,
    exactly: the group's columns and ``quantiles``, an array as long as
    ``probs``. Nulls are left out.

    Values are counted per group and put in order within value ranges, so a
    large group is dealt out to as many tasks as it has ranges; the counts of
    the ranges below give each range's first position.
    """
    x = F.col(col).cast("double").alias("_x")
    counted = materialize(df.select(*group, x).filter(F.col("_x").isNotNull()).groupBy(*group, "_x").agg(F.count("*").alias("_n")), "value-counts")
    buckets = buckets or 1 + counted.count() // VALUES_IN_ORDER
    ranged = value_bucket(counted, "_x", "_b", buckets, rel_err=1 / (4 * buckets))
    of_group = Window.partitionBy(*group)
    held = ranged.groupBy(*group, "_b").agg(F.sum("_n").alias("_held")).select(  # one row per group and range
        *group, "_b", F.sum("_held").over(of_group).alias("_total"),
        (F.sum("_held").over(of_group.orderBy("_b")) - F.col("_held")).alias("_before"))
    up_to = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group, "_b").orderBy("_x"))
    ordered = ranged.join(held, [*group, "_b"]).withColumn("_up_to", up_to)
    wanted = [F.lit(float(p)) * (F.col("_total") - 1) for p in probs]  # positions from 0
    at = lambda position: F.min(F.when(F.col("_up_to") > F.least(position, F.col("_total") - 1), F.col("_x")))
    ends = ordered.groupBy(*group).agg(F.first("_total").alias("_total"), *(at(F.floor(w)).alias(f"_low{i}") for i, w in enumerate(wanted)),
                                       *(at(F.floor(w) + 1).alias(f"_high{i}") for i, w in enumerate(wanted)))
    between = [F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (w - F.floor(w)) for i, w in enumerate(wanted)]
    return ends.select(*group, F.array(*between).alias("quantiles"))


# --- RFM -----------------------------------------------------------------

RFM_SEGMENTS = ["VIP", "Potential", "Dormant", "At risk", "Other"]


def rfm_metrics(fact: DataFrame, as_of=None) -> DataFrame:
    """recency_days, frequency and monetary_vnd per patron with sales.
    Recency counts to ``as_of``, by default the day after the last sale."""
    f = fact.filter(F.col("patron_id").isNotNull()).withColumn("_d", canon.utc_date(F.col("ordered_at")))
    as_of = as_of or f.agg(F.date_add(F.max("_d"), 1).alias("as_of")).first()["as_of"]
    per = f.groupBy("patron_id").agg(F.max("_d").alias("_last"),
                                     F.count_distinct("receipt_id").cast("bigint").alias("frequency"),
                                     F.sum("sales_vnd").cast("bigint").alias("monetary_vnd"))
    return per.select(
        "patron_id", F.datediff(F.lit(as_of), "_last").cast("int").alias("recency_days"), "frequency",
        "monetary_vnd")


def _score(x: Column, cuts: list[float], recent_high: bool) -> Column:
    below = sum((F.when(x > F.lit(c), 1).otherwise(0) for c in cuts if c is not None), F.lit(0))
    return (F.lit(5) - below) if recent_high else (F.lit(1) + below)


def rfm_segment() -> Column:
    """Segment of a patron with r_score, f_score and m_score."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (F.when((r >= 4) & (f >= 4) & (m >= 3), "VIP")
            .when((r >= 4) & (f <= 3) & (m <= 3), "Potential")
            .when((r <= 2) & (f >= 3), "Dormant")
            .when((r <= 2) & (f <= 2) & (m <= 2), "At risk")
            .otherwise("Other"))


def rfm_scores(rfm: DataFrame, probs: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    cuts = {c: exact_quantiles(rfm, c, list(probs)) for c in ("recency_days", "frequency", "monetary_vnd")}
    s = rfm.withColumns({
        "r_score": _score(F.col("recency_days"), cuts["recency_days"], True).cast("int"),
        "f_score": _score(F.col("frequency"), cuts["frequency"], False).cast("int"),
        "m_score": _score(F.col("monetary_vnd"), cuts["monetary_vnd"], False).cast("int"),
    })
    return s.withColumn("segment", rfm_segment()).select(
        "patron_id", "recency_days", "frequency", "monetary_vnd", "r_score", "f_score", "m_score", "segment")


def monthly_rfm(fact: DataFrame) -> DataFrame:
    """The RFM measures of each patron at the end of every month from their
    first one on, with ``sales_vnd``, their sales in that month.

    Months are those with sales. Lines are added up once per patron and month;
    later months build on the sums before them. All lines of a receipt share
    their time.
    """
    lines = with_month(fact.filter(F.col("patron_id").isNotNull())).withColumn("_d", canon.utc_date(F.col("ordered_at")))
    monthly = materialize(lines.groupBy("patron_id", "month").agg(
        F.max("_d").alias("_last"), F.count_distinct("receipt_id").alias("_receipts"), F.sum("sales_vnd").alias("_sales")), "patron-months")
    months = sorted(r[0] for r in monthly.select("month").distinct().collect())  # as long as the calendar
    so_far = Window.partitionBy("patron_id").orderBy("month")
    until = F.lead("month").over(so_far)
    sums = monthly.select("patron_id", F.col("month").alias("_from"), until.alias("_until"), "_sales", F.max("_last").over(so_far).alias("_last"),
                          F.sum("_receipts").over(so_far).alias("frequency"), F.sum("_sales").over(so_far).alias("monetary_vnd"))
    calendar = F.array(*map(F.lit, months)).cast("array<date>")
    covered = F.filter(calendar, lambda m: (m >= F.col("_from")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return sums.withColumn("month", F.explode(covered)).select(
        "month", "patron_id", F.datediff(F.add_months("month", 1), "_last").alias("recency_days"), "frequency", "monetary_vnd",
        F.when(F.col("month") == F.col("_from"), F.col("_sales")).otherwise(0).alias("sales_vnd"))


def rfm_segment_moves(fact: DataFrame, probs: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Patrons by month and by their segments in the previous and this month,
    with their sales in the month. Scores are worked out anew for each month
    from all sales up to its end."""
    measures = ["recency_days", "frequency", "monetary_vnd"]
    rfm = materialize(monthly_rfm(fact), "monthly-rfm")
    values = rfm.unpivot("month", measures, "measure", "value")
    cuts = grouped_quantiles(values, ["month", "measure"], "value", list(probs)).groupBy("month").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", "quantiles"))).alias("_cuts"))  # three per month
    below = lambda c: F.size(F.filter(F.col("_cuts")[c], lambda cut: cut < F.col(c)))
    scored = rfm.join(F.broadcast(cuts), "month").withColumns(  # one row per month
        {"r_score": 5 - below("recency_days"), "f_score": 1 + below("frequency"), "m_score": 1 + below("monetary_vnd")})
    before = F.lag("segment").over(Window.partitionBy("patron_id").orderBy("month"))
    return (scored.withColumn("segment", rfm_segment()).withColumn("from_segment", F.coalesce(before, F.lit("New")))
            .groupBy("month", "from_segment", F.col("segment").alias("to_segment"))
            .agg(F.count("*").alias("patrons"), F.sum("sales_vnd").cast("bigint").alias("sales_vnd")))


def rfm_segment_summary(scores: DataFrame) -> DataFrame:
    spark = scores.sparkSession
    g = scores.groupBy("segment").agg(
        F.count(F.lit(1)).alias("patrons"), F.sum("monetary_vnd").alias("monetary_vnd"),
        F.avg("recency_days").alias("avg_recency_days"))
    segs = spark.createDataFrame([(s,) for s in RFM_SEGMENTS], "segment string")
    # Five segment rows: the total is a window over them.
    out = segs.join(g, "segment", "left").withColumn(
        "_t", F.sum(F.coalesce("patrons", F.lit(0))).over(Window.partitionBy()))
    return out.select(
        "segment", F.coalesce("patrons", F.lit(0)).cast("bigint").alias("patrons"),
        F.when(F.col("_t") > 0, F.coalesce("patrons", F.lit(0)) * 100.0 / F.col("_t")).cast("double").alias("share_pct"),
        F.coalesce("monetary_vnd", F.lit(0)).cast("bigint").alias("monetary_vnd"),
        F.col("avg_recency_days").cast("double"),
    )
