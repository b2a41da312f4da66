"""Parameters of a report refresh."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from visitledger.schema import (
    CURRENCY_LABEL,
    DEFAULT_CATEGORIES,
    DEFAULT_PERIOD_END,
    DEFAULT_PERIOD_START,
    DEFAULT_RUN_TIME,
    DEFAULT_STATES,
)


@dataclass(frozen=True)
class ReportParams:
    """Reporting period, allow-lists, currency label and the run time.

    The run time is a parameter rather than the clock so that a rerun with
    the same inputs gives identical tables.
    """

    period_start: str | None = DEFAULT_PERIOD_START
    period_end: str | None = DEFAULT_PERIOD_END
    states: list[str] = field(default_factory=lambda: list(DEFAULT_STATES))
    categories: list[str] = field(default_factory=lambda: list(DEFAULT_CATEGORIES))
    currency: str = CURRENCY_LABEL
    run_time: dt.datetime = DEFAULT_RUN_TIME
    top_n: int = 5
