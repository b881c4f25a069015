"""Business rules of the staging and mart models, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default currency for a missing value, and the only raw status counted as a sale.
DEFAULT_CURRENCY = "USD"
COMPLETED_STATUS = "completed"

# Amount tiers of one transaction: above 1000 is high, above 100 medium, else low
# (bounds exclusive).
AMOUNT_TIERS = (("high", 1000), ("medium", 100))
LOW_TIER = "low"
HIGH_VALUE_TIER = "high"

# Customer tiers by lifetime value: at least 10000 platinum, 1000 gold, 100 silver,
# else bronze (bounds inclusive).
USER_TIERS = (("platinum", 10000), ("gold", 1000), ("silver", 100))
BASE_USER_TIER = "bronze"


def lower_trim(c: Column | str) -> Column:
    """Lower-case and strip leading/trailing U+0020 spaces; tabs and other blanks stay."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def upper_coalesce(c: Column | str, default: str = DEFAULT_CURRENCY) -> Column:
    """Upper-case with a default for NULL; deliberately not trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.coalesce(c, F.lit(default)))


def is_completed(raw_status: Column | str) -> Column:
    """True only when the raw status is exactly 'completed'; never NULL."""
    c = F.col(raw_status) if isinstance(raw_status, str) else raw_status
    return c.eqNullSafe(COMPLETED_STATUS)


def amount_tier(amount: Column | str) -> Column:
    amount = F.col(amount) if isinstance(amount, str) else amount
    expr = None
    for name, bound in AMOUNT_TIERS:
        expr = F.when(amount > bound, name) if expr is None else expr.when(amount > bound, name)
    return expr.otherwise(LOW_TIER)


def user_tier(lifetime_value: Column | str) -> Column:
    """Tier from the unrounded lifetime value; NULL (no purchase) is the base tier."""
    v = F.col(lifetime_value) if isinstance(lifetime_value, str) else lifetime_value
    expr = None
    for name, bound in USER_TIERS:
        expr = F.when(v >= bound, name) if expr is None else expr.when(v >= bound, name)
    return expr.otherwise(BASE_USER_TIER)
