"""Parsing of mixed-format date text.

A feed mixes several date layouts in one column. Each layout is a pair of a
regular expression, which decides whether the text has that shape, and a
Spark datetime pattern, which reads it. The first layout whose shape matches
and whose value is a real calendar date wins; anything else is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLayout = tuple[str, str]

# Policy effective and expiry dates: MM/DD/YYYY, MM-DD-YYYY, YYYY-MM-DD, YYYYMMDD, in that order.
# Month and day may have one or two digits in the separated forms.
POLICY_DATE_LAYOUTS: tuple[DateLayout, ...] = (
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", "M-d-yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{8}$", "yyyyMMdd"),
)

# Accident and report dates: YYYY-MM-DD, M/D/YYYY, D-Mon-YYYY (English month, any case).
LOSS_DATE_LAYOUTS: tuple[DateLayout, ...] = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}-[A-Za-z]{3}-\d{4}$", "d-MMM-yyyy"),
)


def _sql_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_mixed_date_sql(c: str, layouts: Sequence[DateLayout] = POLICY_DATE_LAYOUTS) -> str:
    """SQL text of :func:`parse_mixed_date` over the expression ``c``."""
    text = f"trim({c})"
    attempts = [
        f"CASE WHEN {text} RLIKE {_sql_text(shape)} THEN try_to_date({text}, {_sql_text(pattern)}) END"
        for shape, pattern in layouts
    ]
    return f"coalesce({', '.join(attempts)})" if len(attempts) > 1 else attempts[0]


def parse_mixed_date(c: str, layouts: Sequence[DateLayout] = POLICY_DATE_LAYOUTS) -> Column:
    """Trim the text and read it with the first layout that fits; NULL if none does.

    ``c`` is a column name or SQL expression over the input's columns.
    Impossible dates such as 02/30/2024 fit the shape but are not dates, so
    they give NULL rather than an error.
    """
    return F.expr(parse_mixed_date_sql(c, layouts))
