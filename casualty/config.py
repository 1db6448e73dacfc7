"""Run parameters and the fixed business constants of the GL pipeline."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, replace

# Annual statement lines (decimal point removed) that are general liability.
GL_ASL_CODES = ("171", "172", "181", "182")

# Caps that stand in for an open-ended top band.
POLICY_BAND_CAP = 999_999_999
LOSS_BAND_CAP = 999_999_999_999

# Earned premium may exceed written premium by this factor before a row is flagged.
EARNED_TOLERANCE = "1.001"

_CARRIER_RE = re.compile(r"^[A-Za-z0-9_]+$")


@dataclass(frozen=True)
class RunConfig:
    """One submission: a carrier's feed evaluated as of a date.

    ``submission_id`` is the carrier code, an underscore and the evaluation
    date without dashes, e.g. ``CARRIER_B_20251231``.
    """

    carrier_code: str = "CARRIER_B"
    eval_date: dt.date = dt.date(2025, 12, 31)

    def __post_init__(self) -> None:
        if not _CARRIER_RE.match(self.carrier_code):
            raise ValueError(f"carrier code must be letters, digits or '_': {self.carrier_code!r}")
        if isinstance(self.eval_date, str):
            object.__setattr__(self, "eval_date", dt.date.fromisoformat(self.eval_date))

    @property
    def submission_id(self) -> str:
        return f"{self.carrier_code}_{self.eval_date:%Y%m%d}"

    def as_of(self, eval_date: dt.date | str) -> "RunConfig":
        """The same carrier evaluated at another date."""
        return replace(self, eval_date=eval_date)
