import datetime as dt
import random

from sparkfolio.operators import funnel, retail

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
EVENTS = "event_id long, user_id long, session_id string, step string, event_ts timestamp, received_at timestamp, device string, app_version string, props string"


def event(i, user, session, step, minute, props=None):
    when = T0 + dt.timedelta(minutes=minute)
    return (i, user, session, step, when, when, "ios", "1", props)


def test_product_pairs(spark):
    held = {1: [1, 2], 2: [1, 2, 2], 3: [1], 4: [3]}
    fact = spark.createDataFrame([(r, p) for r, ps in held.items() for p in ps], "receipt_id long, product_id long")
    row, = retail.product_pairs(fact).collect()
    assert tuple(row) == (1, 2, 2, 0.5, 2 / 3, 1.0, 4 / 3)


def test_funnel_with_one_user_holding_most_events(spark):
    rng, steps = random.Random(1), ["Login", "ViewProduct", "AddToCart", "Checkout", "Payment"]
    rows = [event(i, 1 if i % 10 else rng.randint(2, 30), "s", rng.choice(steps[: rng.randint(1, 5)]), rng.randint(0, 2000)) for i in range(3000)]
    reach = [0] * 5
    for user in {r[1] for r in rows}:
        since = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        for k, step in enumerate(steps):
            times = [r[4] for r in rows if r[1] == user and r[3] == step and r[4] > since]
            if not times:
                break
            since, reach[k] = min(times), reach[k] + 1
    found = funnel.app_funnel(spark.createDataFrame(rows, EVENTS)).orderBy("step_no").collect()
    assert [r.users for r in found] == reach


def test_guests_keep_their_lines(spark):
    fact = spark.createDataFrame([(1, None), (2, 7), (3, 8)], "receipt_id long, patron_id long")
    patrons = spark.createDataFrame([(7, "a", " gold", "nam", None, None, T0, 1)],
                                    "patron_id long, full_name string, tier string, gender string, phone string, email string, joined_at timestamp, home_shop_id long")
    found = {r.receipt_id: (r.patron_id, r.tier, r.gender) for r in retail.with_patron(fact, patrons).collect()}
    assert found == {1: (None, None, None), 2: (7, "Gold", "Male"), 3: (8, None, None)}
