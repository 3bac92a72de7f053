"""Column expressions shared by the operators: keys, money, dates and labels."""

from farelens.functions.columns import (
    SURROGATE_NULL,
    deal_flag,
    deal_score,
    lead_bucket,
    lead_days,
    money,
    route_dest,
    route_origin,
    surrogate_key,
    utc_date,
    utc_iso_instant,
)

__all__ = [
    "SURROGATE_NULL",
    "deal_flag",
    "deal_score",
    "lead_bucket",
    "lead_days",
    "money",
    "route_dest",
    "route_origin",
    "surrogate_key",
    "utc_date",
    "utc_iso_instant",
]
