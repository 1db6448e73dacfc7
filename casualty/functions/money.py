"""Money arithmetic: whole-unit rounding and pro-rata earned premium.

All amounts stay in exact decimal or integer arithmetic; nothing passes
through a double, so results do not depend on binary rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_whole(c: Column | str) -> Column:
    """Round a decimal amount to whole units, halves away from zero, as a long."""
    return F.round(_col(c), 0).cast("long")


def earned_premium(
    wprem: str,
    eff_date: str,
    exp_date: str,
    eval_date: dt.date | str,
) -> Column:
    """Pro-rata earned premium as of ``eval_date``, to three decimals.

    elapsed = max(0, eval - eff) days, term = max(1, exp - eff) days and
    earned = written * min(elapsed, term) / term, rounded half away from zero.
    A zero or negative term therefore earns nothing up to and including the
    effective date and everything after it. NULL when any input is NULL.

    Arguments are column names (``eval_date`` may also be a date). The
    quotient is formed in integer thousandths,
    ``(2000 * |w| * min(elapsed, term) + term) div (2 * term)``, with the sign
    restored afterwards, so ties round exactly.
    """
    return _earned_premium_sql(wprem, eff_date, exp_date, eval_date)


def _earned_premium_sql(w: str, eff: str, exp: str, eval_date: dt.date | str) -> Column:
    """The same formula as one SQL expression over column names (``eval_date``
    a date, or the name of a date column), cheaper to plan.

    When |w| times the earned days is small enough for the thousandths to fit
    a long (checked in double with a wide margin), the quotient is formed in
    long arithmetic; otherwise in 38-digit decimals. Both are exact.
    """
    at = f"DATE '{eval_date.isoformat()}'" if isinstance(eval_date, dt.date) else eval_date
    elapsed = f"greatest(0, datediff({at}, {eff}))"
    term = f"greatest(1, datediff({exp}, {eff}))"
    days = f"least({elapsed}, {term})"
    small = f"CAST(abs({w}) AS DOUBLE) * {days} <= 1.0E15"
    as_long = f"((2000 * CAST(abs({w}) AS BIGINT) * {days} + {term}) div (2 * {term}))"
    as_decimal = (
        f"(CAST(2000 * CAST(abs({w}) AS DECIMAL(38,0)) * CAST({days} AS DECIMAL(38,0)) "
        f"+ {term} AS DECIMAL(38,0)) div CAST({term} * 2 AS DECIMAL(38,0)))"
    )
    thousandths = f"(CASE WHEN {small} THEN {as_long} ELSE {as_decimal} END)"
    return F.expr(
        f"CASE WHEN {w} IS NOT NULL AND {eff} IS NOT NULL AND {exp} IS NOT NULL THEN "
        f"CAST(CAST(CASE WHEN {w} < 0 THEN -{thousandths} ELSE {thousandths} END AS DECIMAL(38,0)) "
        f"* CAST(0.001 AS DECIMAL(3,3)) AS DECIMAL(38,3)) END"
    )
