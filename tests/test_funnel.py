import datetime as dt
import random

from sparkfolio.operators import funnel
from sparkfolio.sources.tables import SCHEMAS

STEPS = ["Login", "login", "ViewProduct", "view_product", "AddToCart", "Checkout", "Payment", "Logout", "AppCrash"]
T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _events(n=400, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = rnd.choice([1, 2, 3, 4, 5, 5, 5, 5])  # user 5 is hot
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 4000))
        rows.append((i, user, f"s{user}-{rnd.randint(0, 3)}", rnd.choice(STEPS), ts, ts, "ios", "1", None))
    rows += rows[:20]  # re-deliveries
    return rows


def _brute(rows, unit):
    order = ["login", "viewproduct", "addtocart", "checkout", "payment"]
    seen, per = set(), {}
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        key = r[4].strftime("%Y-%m-%d") if unit == "day" else None
        step = r[3].strip().lower().replace("_", "")
        if step in order:
            per.setdefault((r[1], key), []).append((order.index(step) + 1, r[4]))
    depth = {}
    for k, evs in per.items():
        t, d = None, 0
        for s in range(1, 6):
            c = [ts for st, ts in evs if st == s and (t is None or ts > t)] if s > 1 else [ts for st, ts in evs if st == 1]
            if s > 1 and t is None:
                break
            if not c:
                break
            t, d = min(c), s
        depth[k] = d
    return depth


def test_funnel_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMAS["app_events"])
    got = {r["step_no"]: r["users"] for r in funnel.app_funnel(df).collect()}
    depth = _brute(rows, None)
    want = {k: sum(1 for d in depth.values() if d >= k) for k in range(1, 6)}
    assert got == want
    assert all(got[k] >= got[k + 1] for k in range(1, 5))


def test_funnel_by_day_matches_brute_force(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, SCHEMAS["app_events"])
    got = {(str(r["day"]), r["step_no"]): r["users"] for r in funnel.funnel_by_day(df).collect()}
    depth = _brute(rows, "day")
    days = {k[1] for k, d in depth.items() if d >= 1}
    want = {(day, s): sum(1 for k, d in depth.items() if k[1] == day and d >= s) for day in days for s in range(1, 6)}
    assert got == want


def test_user_activity_counts_distinct_events(spark):
    rows = _events()
    df = spark.createDataFrame(rows, SCHEMAS["app_events"])
    got = {r["user_id"]: r for r in funnel.user_activity(df).collect()}
    distinct = {r[0]: r for r in rows}
    for u, r in got.items():
        assert r["events"] == sum(1 for x in distinct.values() if x[1] == u)
    depth = _brute(rows, None)
    assert all(got[u]["max_depth"] == depth.get((u, None), 0) for u in got)


def test_daily_users_keep_one_sketch_per_day(spark):
    rows = [(i // 2, i % 7, dt.datetime(2025, 7, 1 + i % 4 // 2, 12)) for i in range(40)]
    daily = funnel.daily_active_users(spark.createDataFrame(rows, "event_id long, user_id long, event_ts timestamp"))
    plan = daily._jdf.queryExecution().sparkPlan().toString()
    assert not [line for line in plan.splitlines() if "approx_count_distinct" in line and "event_id" in line]
    assert {r.day.day: (r.active_users, r.events) for r in daily.collect()} == {
        day: (len({u for _, u, t in rows if t.day == day}), len({e for e, _, t in rows if t.day == day})) for day in (1, 2)}


def test_session_depth_over_days_without_joins(spark):
    rng = random.Random(4)
    steps = ["Login", "view_product", "AddToCart", "Checkout", "Payment", "Logout"]
    rows = [(i, i % 5, f"s{rng.randrange(60)}", rng.choice(steps), dt.datetime(2025, 7, 1, 20) + dt.timedelta(hours=rng.randrange(12)))
            for i in range(700)]
    events = spark.createDataFrame(rows, "event_id long, user_id long, session_id string, step string, event_ts timestamp")
    found = funnel.session_depth(events)
    assert "Join" not in found._jdf.queryExecution().toString()
    reach = funnel.funnel_reach(funnel.with_step_no(events), ["session_id"])
    want = {r.session_id: r.depth for r in reach.select("session_id", funnel.depth_column().alias("depth")).collect()}
    depths = {r.session_id: r.depth for r in found.collect()}
    assert {s: d for s, d in depths.items() if d} == {s: d for s, d in want.items() if d} and len(set(depths.values())) > 3
