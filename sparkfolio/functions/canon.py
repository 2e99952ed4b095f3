"""Canonical forms of dirty categorical fields, as Column builders.

All mappings are plain ``CASE`` expressions over trimmed, lower-cased text,
so they run inside whole-stage codegen and work on batch and stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales channels: squashed key (trimmed, lower-cased, '-' and spaces removed) -> label.
CHANNELS = {"takeaway": "Take-away", "instore": "In-store", "delivery": "Delivery"}
# Payment methods, keyed the same way.
PAYMENTS = {"cash": "Cash", "card": "Card", "ewallet": "E-wallet", "voucher": "Voucher"}
# App funnel steps in order; key is trimmed, lower-cased, '_' removed.
FUNNEL_STEPS = ["Login", "ViewProduct", "AddToCart", "Checkout", "Payment"]
# Other app steps that the event table keeps but the funnel ignores.
OTHER_STEPS = ["Logout", "AppCrash"]
# Loyalty tiers.
TIERS = ["Silver", "Gold", "Platinum"]
# Gender spellings (lower-case) -> label; 'nam' and 'nữ' are Vietnamese.
GENDERS = {"male": "Male", "m": "Male", "nam": "Male",
           "female": "Female", "f": "Female", "nữ": "Female"}


def _lookup(key: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr


def squash(c: Column, strip: str) -> Column:
    """Trim, lower-case and delete every character of ``strip``."""
    return F.translate(F.lower(F.trim(c)), strip, "")


def channel(c: Column) -> Column:
    """Take-away / In-store / Delivery, or null when unrecognised."""
    return _lookup(squash(c, "- "), CHANNELS)


def payment(c: Column) -> Column:
    """Cash / Card / E-wallet / Voucher; null stays null."""
    return _lookup(squash(c, "- "), PAYMENTS)


def step(c: Column) -> Column:
    """Canonical app step (funnel steps plus Logout and AppCrash), else null."""
    mapping = {s.lower(): s for s in FUNNEL_STEPS + OTHER_STEPS}
    return _lookup(squash(c, "_"), mapping)


def funnel_step_no(c: Column) -> Column:
    """1..5 for the funnel steps of a raw step value, else null."""
    key = squash(c, "_")
    expr = None
    for i, s in enumerate(FUNNEL_STEPS, start=1):
        cond = key == F.lit(s.lower())
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def tier(c: Column) -> Column:
    return _lookup(F.lower(F.trim(c)), {t.lower(): t for t in TIERS})


def gender(c: Column) -> Column:
    return _lookup(F.lower(F.trim(c)), GENDERS)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def levels_lookup(c: Column, levels: list[str]) -> Column:
    """Map trimmed, case-folded text to the listed spelling; keep it otherwise."""
    key = F.lower(F.trim(c))
    expr = _lookup(key, {lv.lower(): lv for lv in levels})
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(expr, c))
