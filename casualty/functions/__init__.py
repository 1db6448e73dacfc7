"""Column-level expressions: cleaning, date parsing, money and metric aggregates."""

from casualty.functions.cleaning import (
    clean_state,
    clean_zip,
    normalize_asl,
    null_sentinel,
    pad_class_code,
    territory,
    upper_trim,
)
from casualty.functions.dates import LOSS_DATE_LAYOUTS, POLICY_DATE_LAYOUTS, parse_mixed_date
from casualty.functions.metrics import ALL_METRICS, METRIC_SOURCES, metric, metric_columns
from casualty.functions.money import earned_premium, round_whole

__all__ = [
    "ALL_METRICS",
    "LOSS_DATE_LAYOUTS",
    "METRIC_SOURCES",
    "POLICY_DATE_LAYOUTS",
    "clean_state",
    "clean_zip",
    "earned_premium",
    "metric",
    "metric_columns",
    "normalize_asl",
    "null_sentinel",
    "pad_class_code",
    "parse_mixed_date",
    "round_whole",
    "territory",
    "upper_trim",
]
