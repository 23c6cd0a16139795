"""Run settings for the ticket-market jobs.

Everything the jobs need besides the ticket rows themselves: the sample rate, the
invalid carrier codes, the defaults for carriers missing from the carrier profile
lookup, the distance band size and the thresholds of the pruning, report and flow
checks.  The per-carrier values (ancillary fee, extra seats, ULCC flag) and the metro
membership are lookup tables, passed as DataFrames next to the settings.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def _non_negative(name: str, value: float) -> None:
    if value is None or value < 0:
        raise ValueError(f"{name} must be a non-negative number, got {value!r}")


@dataclass(frozen=True)
class PruningFloors:
    """Thresholds of the thin-traffic pruning, in passengers a day and shares (0-1)."""

    row_pax_day: float = 1.0
    market_pax_day: float = 1.0
    metro_pax_day: float = 1.0
    market_share: float = 0.01
    metro_share: float = 0.005
    exempt_pax_day: float = 30.0

    def __post_init__(self) -> None:
        for name in ("row_pax_day", "market_pax_day", "metro_pax_day", "market_share",
                     "metro_share", "exempt_pax_day"):
            _non_negative(name, getattr(self, name))


@dataclass(frozen=True)
class ReportFloors:
    """Which rows qualify for the competition report.

    ``metro_share`` given as 1 or more is read as a percentage (1 means 0.01).
    """

    metro_share: float = 0.01
    row_pax_day: float = 1.0
    metro_pax_day: float = 10.0

    def __post_init__(self) -> None:
        for name in ("metro_share", "row_pax_day", "metro_pax_day"):
            _non_negative(name, getattr(self, name))

    @property
    def metro_share_fraction(self) -> float:
        return self.metro_share if self.metro_share < 1 else self.metro_share / 100.0


@dataclass(frozen=True)
class FlowTolerance:
    """Directional flow check: a pair is flagged when both tolerances are exceeded.

    ``quantity`` is in passengers a day.  ``percent`` outside (-1, 1) is read as a
    percentage (5 means 0.05), inside it as a fraction.
    """

    quantity: float = 5.0
    percent: float = 5.0

    def __post_init__(self) -> None:
        _non_negative("quantity", self.quantity)
        _non_negative("percent", self.percent)

    @property
    def percent_fraction(self) -> float:
        return self.percent if -1 < self.percent < 1 else self.percent / 100.0


@dataclass(frozen=True)
class Settings:
    """All scalar settings of a report run.

    ``sample_scale`` is how many tickets one sampled record stands for: the ticket
    feed is a 10% sample, so 10.  Daily rates are ``sample_scale * total / days``.
    """

    sample_scale: int = 10
    invalid_carriers: tuple[str, ...] = ("--", "99")
    default_ancillary_fee: float = 7.0
    default_extra_seats: float = 0.0
    distance_band: float = 200.0
    pruning: PruningFloors = field(default_factory=PruningFloors)
    report: ReportFloors = field(default_factory=ReportFloors)
    flow: FlowTolerance = field(default_factory=FlowTolerance)

    def __post_init__(self) -> None:
        if self.sample_scale <= 0:
            raise ValueError("sample_scale must be positive")
        if self.distance_band <= 0:
            raise ValueError("distance_band must be positive")
        _non_negative("default_ancillary_fee", self.default_ancillary_fee)
        _non_negative("default_extra_seats", self.default_extra_seats)


DEFAULT_SETTINGS = Settings()
