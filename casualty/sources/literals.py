"""Small constant tables and SQL literals built inside the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_literal(value) -> str:
    """A Python value (None, bool, int or text) as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small constant table built from literals inside the JVM.

    One SQL statement: the optimizer turns it into a local relation, so no
    Python worker starts and the plan carries the rows themselves.
    """
    fields = [f.strip().split(" ", 1) for f in ddl.split(",")]
    names = [n for n, _ in fields]
    casts = ", ".join(f"CAST({n} AS {t}) AS {n}" for n, t in fields)
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {t}) AS {n}" for n, t in fields)
        return spark.sql(f"SELECT {nulls} WHERE FALSE")
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({', '.join(names)})")
