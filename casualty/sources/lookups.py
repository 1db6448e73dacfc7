"""Code and band lookups, and validation of a carrier-supplied code book.

All five lookups live in one long table ``(code_set, code, label, band_min,
band_max)``:

* ``asl_subline``  - normalized ASL -> subline
* ``asl_coverage`` - normalized ASL -> coverage trigger
* ``claim_status`` - cleaned raw status -> status code
* ``policy_size``  - band name, inclusive written-premium bounds
* ``loss_size``    - band name, inclusive incurred-indemnity bounds

A NULL ``band_max`` means open-ended. A carrier may supply its own code book;
each of its sets replaces the default only when it passes the declared
lookup checks.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casualty.operators.checks import Check, accepted_values, evaluate_checks, not_null, unique
from casualty.sources.literals import literal_table, sql_literal

CODE_BOOK_DDL = "code_set string, code string, label string, band_min bigint, band_max bigint"

CODE_SETS = ("asl_subline", "asl_coverage", "claim_status", "policy_size", "loss_size")

# Default code book: the standard GL code and band lookups, 27 rows.
DEFAULT_CODE_BOOK: list[tuple[str, str, str, int | None, int | None]] = [
    ("asl_subline", "171", "GL-PO", None, None),
    ("asl_subline", "172", "GL-PO", None, None),
    ("asl_subline", "181", "GL-PC", None, None),
    ("asl_subline", "182", "GL-PC", None, None),
    ("asl_coverage", "171", "OCC", None, None),
    ("asl_coverage", "172", "CM", None, None),
    ("asl_coverage", "181", "OCC", None, None),
    ("asl_coverage", "182", "CM", None, None),
    ("claim_status", "OPEN", "O", None, None),
    ("claim_status", "CLSD", "C", None, None),
    ("claim_status", "REOP", "R", None, None),
    ("policy_size", "MICRO", "MICRO", 0, 5000),
    ("policy_size", "SMALL", "SMALL", 5001, 25000),
    ("policy_size", "MEDIUM", "MEDIUM", 25001, 100000),
    ("policy_size", "LARGE", "LARGE", 100001, 500000),
    ("policy_size", "JUMBO", "JUMBO", 500001, None),
    ("loss_size", "1", "1", 1, 5000),
    ("loss_size", "2", "2", 5001, 10000),
    ("loss_size", "3", "3", 10001, 25000),
    ("loss_size", "4", "4", 25001, 50000),
    ("loss_size", "5", "5", 50001, 100000),
    ("loss_size", "6", "6", 100001, 250000),
    ("loss_size", "7", "7", 250001, 500000),
    ("loss_size", "8", "8", 500001, 1000000),
    ("loss_size", "9", "9", 1000001, 2000000),
    ("loss_size", "10", "10", 2000001, 3000000),
    ("loss_size", "11", "11", 3000001, None),
]

# Accepted values of the lookup checks.
SUBLINES = ("GL-PO", "GL-PC")
COVERAGE_TRIGGERS = ("OCC", "CM")
STATUS_CODES = ("O", "C", "R")
POLICY_SIZE_BANDS = ("MICRO", "SMALL", "MEDIUM", "LARGE", "JUMBO")
LOSS_SIZE_BANDS = tuple(str(i) for i in range(12))  # '0'..'11'; band 0 comes from a rule

# The 19 declared lookup checks: (code_set, check_name, column, accepted values or None).
CODE_BOOK_CHECKS: list[tuple[str, str, str, tuple[str, ...] | None]] = [
    ("asl_subline", "not_null_code", "code", None),
    ("asl_subline", "not_null_label", "label", None),
    ("asl_subline", "unique_code", "code", None),
    ("asl_subline", "accepted_label", "label", SUBLINES),
    ("asl_coverage", "not_null_code", "code", None),
    ("asl_coverage", "not_null_label", "label", None),
    ("asl_coverage", "unique_code", "code", None),
    ("asl_coverage", "accepted_label", "label", COVERAGE_TRIGGERS),
    ("policy_size", "not_null_code", "code", None),
    ("policy_size", "not_null_band_min", "band_min", None),
    ("policy_size", "unique_code", "code", None),
    ("policy_size", "accepted_code", "code", POLICY_SIZE_BANDS),
    ("loss_size", "not_null_code", "code", None),
    ("loss_size", "not_null_band_min", "band_min", None),
    ("loss_size", "unique_code", "code", None),
    ("claim_status", "not_null_code", "code", None),
    ("claim_status", "not_null_label", "label", None),
    ("claim_status", "unique_code", "code", None),
    ("claim_status", "accepted_label", "label", STATUS_CODES),
]

# Lookups broadcast to every task must stay below this many rows.
MAX_BROADCAST_LOOKUP_ROWS = 100_000


def default_code_book(spark: SparkSession) -> DataFrame:
    return literal_table(spark, DEFAULT_CODE_BOOK, CODE_BOOK_DDL)


def code_book_checks() -> list[Check]:
    """The 19 declared lookup checks, each scoped to the rows of its code set."""
    checks = []
    for code_set, check_name, column, accepted in CODE_BOOK_CHECKS:
        scope = f"code_set = {sql_literal(code_set)}"
        if check_name.startswith("not_null"):
            check = not_null(code_set, column, scope=scope)
        elif check_name.startswith("unique"):
            check = unique(code_set, column, scope=scope)
        else:
            check = accepted_values(code_set, column, accepted, scope=scope)
        checks.append(replace(check, name=check_name))
    return checks


def _check_failures(book: DataFrame) -> DataFrame:
    """One row per declared lookup check with its failure count, in one pass over the book."""
    return evaluate_checks(book, code_book_checks()).select(
        "check_no", F.col("table_name").alias("code_set"), "check_name", "failures"
    )


def validate_code_book(book: DataFrame) -> DataFrame:
    """Run the 19 declared lookup checks over a code book.

    Returns ``code_set, check_name, failures, severity, status``. Not-null
    checks count NULL rows, unique checks count distinct non-NULL codes on
    more than one row of their set, accepted-value checks count distinct
    non-NULL values outside their list (compared exactly). Band overlaps are
    not checked. Rows of unknown code sets are ignored.
    """
    return _check_failures(book).orderBy("check_no").select(
        "code_set",
        "check_name",
        "failures",
        F.lit("error").alias("severity"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("error")).alias("status"),
    )


def load_lookups(book: DataFrame) -> DataFrame:
    """The long lookup table: each code-book set that passes its checks, else the default set."""
    spark = book.sparkSession
    passed = (
        _check_failures(book)
        .groupBy("code_set")
        .agg((F.sum("failures") == 0).alias("passed"))
        .where("passed")
        .select("code_set")
    )
    # A set with no rows in the book never passes (it has nothing to use).
    present = book.select("code_set").distinct()
    usable = passed.join(present, "code_set")
    taken = book.join(F.broadcast(usable), "code_set", "left_semi")
    fallback = default_code_book(spark).join(F.broadcast(usable), "code_set", "left_anti")
    return taken.select(*[c.split()[0] for c in CODE_BOOK_DDL.split(", ")]).unionByName(fallback)


# A code book up to this many rows is read into the plan as literal expressions.
MAX_INLINE_LOOKUP_ROWS = 1_000

CodeRow = tuple[str, str, str, "int | None", "int | None"]


@dataclass(frozen=True)
class Lookups:
    """The five lookups of a run, taken from one long code book.

    ``max_rows`` bounds the code book's row count. ``rows`` holds the code
    book's rows themselves when it is small enough to place in the plan as
    expressions (a map per code set, a CASE chain per band set); the joins
    then need no broadcast at all. Otherwise the lookups are joined, by
    broadcast when ``max_rows`` allows it.
    """

    book: DataFrame
    max_rows: int
    rows: tuple[CodeRow, ...] | None = None

    def _pick(self, code_set: str) -> DataFrame:
        return self.book.where(F.col("code_set") == code_set)

    def set_rows(self, code_set: str) -> list[CodeRow] | None:
        if self.rows is None:
            return None
        return [r for r in self.rows if r[0] == code_set]

    @property
    def subline(self) -> DataFrame:
        return self._pick("asl_subline").select(F.col("code").alias("asl_normalized"), F.col("label").alias("subline"))

    @property
    def coverage(self) -> DataFrame:
        return self._pick("asl_coverage").select(
            F.col("code").alias("asl_normalized"), F.col("label").alias("coverage_trigger")
        )

    @property
    def claim_status(self) -> DataFrame:
        return self._pick("claim_status").select(
            F.col("code").alias("raw_status"), F.col("label").alias("status_code")
        )

    @property
    def policy_bands(self) -> DataFrame:
        return self._pick("policy_size").select(F.col("code").alias("band"), "band_min", "band_max")

    @property
    def loss_bands(self) -> DataFrame:
        return self._pick("loss_size").select(F.col("code").alias("band"), "band_min", "band_max")

    @staticmethod
    def defaults(spark: SparkSession) -> "Lookups":
        return Lookups(default_code_book(spark), len(DEFAULT_CODE_BOOK), tuple(DEFAULT_CODE_BOOK))

    @staticmethod
    def from_validated(book: DataFrame) -> "Lookups":
        """Lookups from a carrier code book: validated sets, else the defaults.

        A code book is a small reference table. Its size is measured first;
        when it is within the inline limit its rows are read into the plan,
        otherwise it stays a table that is joined.
        """
        table = load_lookups(book)
        size = table.count()
        if size <= MAX_INLINE_LOOKUP_ROWS:
            rows = tuple(tuple(r) for r in table.collect())
            return Lookups(table, size, rows)
        return Lookups(table, size)
