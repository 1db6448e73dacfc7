"""The three ways of applying a lookup give the same fact."""

from __future__ import annotations

import pytest

from casualty.config import RunConfig
from casualty.operators.fact import build_stages
from casualty.sources.feed import read_feed
from casualty.sources.lookups import Lookups, default_code_book
from tests.compare import differences


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Within the broadcast limit: a broadcast range join. Above it: an equi-join on the
# value's digit bucket (Spark may still broadcast it on its own size estimate).
@pytest.mark.parametrize("max_rows,expected_join", [(27, "BroadcastNestedLoopJoin"), (10**9, "__span_bucket")])
def test_join_paths_match_expressions(spark, data_dir, max_rows, expected_join):
    raw = read_feed(spark, str(data_dir / "odd" / "gl_feed.parquet"))
    inline = build_stages(raw, RunConfig(), Lookups.defaults(spark)).fact
    joined_lookups = Lookups(default_code_book(spark), max_rows)
    joined = build_stages(raw, RunConfig(), joined_lookups).fact
    assert expected_join in _plan(joined)
    diff = differences([tuple(r) for r in joined.collect()], [tuple(r) for r in inline.collect()])
    assert not diff, diff


def test_overlapping_bands_are_joined(spark, data_dir):
    # A made-up code book whose loss bands overlap: rows must repeat, as a join gives.
    rows = [
        ("loss_size", "1", "1", 1, 5000),
        ("loss_size", "2", "2", 4000, None),
    ]
    book = spark.createDataFrame(rows, "code_set string, code string, label string, band_min bigint, band_max bigint")
    defaults = Lookups.defaults(spark)
    others = [r for r in defaults.rows if r[0] != "loss_size"]
    lookups = Lookups(book.unionByName(default_code_book(spark).where("code_set <> 'loss_size'")), 20,
                      tuple(others) + tuple(rows))
    raw = read_feed(spark, str(data_dir / "sf0.001" / "gl_feed.parquet"))
    fact = build_stages(raw, RunConfig(), lookups).fact
    base = build_stages(raw, RunConfig(), defaults).fact
    overlap = base.where("tl_inc_indem BETWEEN 4000 AND 5000 AND claim_id IS NOT NULL").count()
    assert fact.count() == base.count() + overlap


def test_validated_code_book_builds_the_same_fact(spark, data_dir):
    # Every set of this code book fails a check, so the defaults are used throughout.
    folder = data_dir / "sf0.001"
    book = spark.read.parquet(str(folder / "ref_codes.parquet"))
    validated = Lookups.from_validated(book)
    assert validated.rows is not None and len(validated.rows) == 27
    raw = read_feed(spark, str(folder / "gl_feed.parquet"))
    a = build_stages(raw, RunConfig(), validated).fact
    b = build_stages(raw, RunConfig(), Lookups.defaults(spark)).fact
    assert not differences([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
