"""The canonical GL transaction fact and the stages that lead to it.

``build_stages`` composes the whole chain as one lazy plan:

    raw feed -> stage_feed -> filter_gl_lines -> enrich_policies
             -> enrich_claims -> band_losses -> flag_quality -> fact

Nothing is deduplicated: one fact row per GL row of the feed, repeats kept.
Every join is a broadcast of a small lookup, so the plan reads the feed once
and has no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casualty.config import RunConfig
from casualty.operators.enrich import (
    band_losses,
    raw_gl_lines,
    enrich_claims,
    enrich_policies,
    filter_gl_lines,
    is_gl_line,
)
from casualty.operators.flags import flag_quality
from casualty.operators.joins import keeps_rows
from casualty.operators.standardize import stage_feed, union_staged
from casualty.schemas import FACT_COLUMNS
from casualty.sources.lookups import Lookups

# Stage columns that the fact renames.
FACT_RENAMES = {"st": "state", "class": "class_cd"}


def project_fact(flagged: DataFrame) -> DataFrame:
    """Select the 43 fact columns in order, renaming ``state`` and ``class_cd``."""
    return flagged.select(
        *[F.col(FACT_RENAMES.get(name, name)).cast(kind).alias(name) for name, kind in FACT_COLUMNS]
    )


@dataclass(frozen=True)
class Stages:
    """Every stage of one run, each a lazy DataFrame over the same feed."""

    staged: DataFrame
    filtered: DataFrame
    policies: DataFrame
    claims: DataFrame
    banded: DataFrame
    flagged: DataFrame
    keeps_rows: bool = False  # the enrichments provably add no rows to the GL rows

    @property
    def fact(self) -> DataFrame:
        return project_fact(self.flagged)

    def views(self) -> dict[str, DataFrame]:
        """Stage name -> frame, under the names SQL users query."""
        return {
            "stg_transactions": self.staged,
            "int_gl_filtered_transactions": self.filtered,
            "int_gl_policies_enriched": self.policies,
            "int_gl_claims_enriched": self.claims,
            "int_gl_claims_with_sol": self.banded,
            "int_gl_qc_flags": self.flagged,
        }


def stages_from_staged(staged: DataFrame, lookups: Lookups, gl_staged: DataFrame | None = None) -> Stages:
    """The stages after staging. ``gl_staged`` may be a staged frame already
    narrowed to GL lines at the scan; it feeds the GL stages."""
    filtered = filter_gl_lines(staged if gl_staged is None else gl_staged)
    policies = enrich_policies(filtered, lookups)
    claims = enrich_claims(policies, lookups)
    banded = band_losses(claims, lookups)
    flagged = flag_quality(banded)
    return Stages(staged, filtered, policies, claims, banded, flagged, keeps_rows(lookups))


def build_stages(raw: DataFrame, config: RunConfig, lookups: Lookups) -> Stages:
    """All stages of one carrier's run from its raw feed (canonical column names).

    The staged stage holds every row; the GL stages read the feed through the
    GL filter stated on the raw line, so the scan can skip non-GL data.
    """
    return stages_from_staged(stage_feed(raw, config), lookups, stage_feed(raw_gl_lines(raw), config))


def build_fact(raw: DataFrame, config: RunConfig, lookups: Lookups) -> DataFrame:
    """The 43-column GL fact of one carrier's raw feed as of ``config.eval_date``."""
    return build_stages(raw, config, lookups).fact


def build_fact_as_of(raw: DataFrame, config: RunConfig, lookups: Lookups, eval_date) -> DataFrame:
    """The fact rebuilt for another evaluation date.

    Only ``eval_date``, ``submission_id``, ``prem`` and the flags that read
    ``prem`` change; claims dated after the evaluation date are kept.
    """
    return build_fact(raw, config.as_of(eval_date), lookups)


def stage_carriers(feeds: Sequence[tuple[DataFrame, RunConfig]], *, gl_only: bool = False) -> DataFrame:
    """Standardize each carrier's feed with its own run stamp, then combine by name.

    ``gl_only`` narrows each raw feed to GL lines at its scan first.
    """
    return union_staged([stage_feed(raw_gl_lines(raw) if gl_only else raw, cfg) for raw, cfg in feeds])


def build_union_fact(feeds: Sequence[tuple[DataFrame, RunConfig]], lookups: Lookups) -> DataFrame:
    """One fact over several carriers, combined ahead of the GL filter."""
    return stages_from_staged(stage_carriers(feeds), lookups, stage_carriers(feeds, gl_only=True)).fact


def checked_frame(staged: DataFrame, lookups: Lookups) -> DataFrame:
    """Every staged row carried through all enrichments, with ``is_gl`` marking GL rows.

    The checks of all stages and of the fact read this one frame, so a full
    check suite scans the feed once. Non-GL rows get NULL subline and
    coverage, which only the staged-level checks look at; the GL stages and
    the fact are its ``is_gl`` rows. The fact's renamed columns are added.
    """
    flagged = flag_quality(band_losses(enrich_claims(enrich_policies(staged, lookups), lookups), lookups))
    return flagged.withColumns(
        {"is_gl": is_gl_line(), **{fact: F.col(stage) for fact, stage in FACT_RENAMES.items()}}
    )
