"""Column expressions that clean a raw feed's codes and identifiers.

Each function takes and returns a ``Column`` built from Spark's own
expressions, so a whole standardization stays inside one generated-code
projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that some feeds use in place of a missing value; matched exactly, before trimming.
NULL_SENTINEL = "NULL"

# Upper-cased, trimmed state values that mean "no state".
STATE_BLANKS = ("", "NAN", "NONE", "NULL")


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Each rule is SQL text over an input expression (a column name, for one), so
# a whole standardization compiles to one projection; the Column forms wrap it.


def null_sentinel_sql(c: str, sentinel: str = NULL_SENTINEL) -> str:
    return f"nullif({c}, {_literal(sentinel)})"


def upper_trim_sql(c: str) -> str:
    return f"upper(trim({c}))"


def clean_state_sql(c: str) -> str:
    s = upper_trim_sql(c)
    blanks = ", ".join(_literal(b) for b in STATE_BLANKS)
    return f"CASE WHEN {s} NOT IN ({blanks}) THEN {s} END"


def clean_zip_sql(c: str) -> str:
    return f"lpad(CAST(CAST({c} AS DECIMAL(38,0)) AS STRING), 5, '0')"


def normalize_asl_sql(c: str) -> str:
    return f"replace(CAST({c} AS STRING), '.', '')"


def pad_class_code_sql(c: str) -> str:
    return f"lpad(CAST(CAST({c} AS DECIMAL(38,0)) AS STRING), 5, '0')"


def territory_sql(zip_cd: str) -> str:
    return f"substring({zip_cd}, 1, 3)"


def null_sentinel(c: str, sentinel: str = NULL_SENTINEL) -> Column:
    """NULL where the text is exactly the sentinel; case and spaces matter."""
    return F.expr(null_sentinel_sql(c, sentinel))


def upper_trim(c: str) -> Column:
    return F.expr(upper_trim_sql(c))


def clean_state(c: str) -> Column:
    """Trimmed, upper-cased state; NULL for NULL, blank, NAN, NONE or NULL text.

    No check against real state codes: ``N.Y.`` is kept as it is.
    """
    return F.expr(clean_state_sql(c))


def clean_zip(c: str) -> Column:
    """Whole-number ZIP as five characters: left-padded with zeros, then cut to five.

    A nine-digit ZIP+4 keeps its first five digits (213456789 gives 21345).
    """
    return F.expr(clean_zip_sql(c))


def normalize_asl(c: str) -> Column:
    """Annual statement line as text without its decimal point: 17.1 gives 171."""
    return F.expr(normalize_asl_sql(c))


def pad_class_code(c: str) -> Column:
    """Class code left-padded with zeros to five characters and cut to five."""
    return F.expr(pad_class_code_sql(c))


def territory(zip_cd: str) -> Column:
    """Territory: the first three characters of the cleaned ZIP."""
    return F.expr(territory_sql(zip_cd))
