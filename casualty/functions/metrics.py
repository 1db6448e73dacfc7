"""The thirteen fact metrics as named aggregate expressions.

Every metric is a plain count or sum, so Spark computes it as a partial
aggregate before the shuffle and a final one after it. Sums skip NULLs and a
sum over only NULLs is NULL. Premium repeated on a policy's claim rows counts
on each row, as the fact stores it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric name -> fact column it sums (None: counts rows).
METRIC_SOURCES: dict[str, str | None] = {
    "transaction_count": None,
    "written_premium": "wprem",
    "earned_premium": "prem",
    "exposure": "expo",
    "weighted_exposure": "wexpo",
    "total_paid_indemnity": "tl_paid_indem",
    "total_incurred_indemnity": "tl_inc_indem",
    "paid_alae": "p_alae",
    "incurred_alae": "i_alae",
    "total_paid_ulae": "tl_paid_ulae",
    "total_incurred_ulae": "tl_inc_ulae",
    "paid_occurrences": "p_occs",
    "incurred_occurrences": "i_occs",
}

ALL_METRICS: tuple[str, ...] = tuple(METRIC_SOURCES)


def metric(name: str) -> Column:
    """The aggregate expression of one metric, aliased to its name."""
    if name not in METRIC_SOURCES:
        raise KeyError(f"unknown metric {name!r}; known: {', '.join(ALL_METRICS)}")
    source = METRIC_SOURCES[name]
    expr = F.count(F.lit(1)) if source is None else F.sum(source)
    return expr.alias(name)


def metric_columns(names: Sequence[str] = ALL_METRICS) -> list[Column]:
    return [metric(n) for n in names]
