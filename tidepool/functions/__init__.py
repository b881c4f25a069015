"""Column expressions shared by the models: text, JSON, time and business rules.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from tidepool.functions.json import (
    is_json_text,
    json_kind,
    json_number,
    json_text,
    json_value,
)
from tidepool.functions.rules import (
    HIGH_VALUE_TIER,
    amount_tier,
    is_completed,
    lower_trim,
    upper_coalesce,
    user_tier,
)
from tidepool.functions.time import (
    calendar_days,
    month_start,
    months_between_starts,
    week_start,
    whole_seconds,
)

__all__ = [
    "HIGH_VALUE_TIER",
    "amount_tier",
    "calendar_days",
    "is_completed",
    "is_json_text",
    "json_kind",
    "json_number",
    "json_text",
    "json_value",
    "lower_trim",
    "month_start",
    "months_between_starts",
    "upper_coalesce",
    "user_tier",
    "week_start",
    "whole_seconds",
]
