"""Description of a keyed time series.

Operators in this package never hard-code column names.  They take a
``SeriesSpec`` that says which columns identify a series, which column holds
the reading time and the calendar day, which columns are measures, and the
expected step between readings.  ``TELEMETRY`` describes hourly wind-turbine
readings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class SeriesSpec:
    keys: tuple[str, ...]
    time: str
    date: str
    measures: tuple[str, ...]
    step_seconds: int = 3600

    def __post_init__(self) -> None:
        if self.step_seconds <= 0:
            raise ValueError(f"step must be a positive number of seconds, got {self.step_seconds}")

    @property
    def day_keys(self) -> tuple[str, ...]:
        """Keys of one series-day: the series keys plus the date."""
        return (*self.keys, self.date)

    def with_step(self, seconds: int) -> "SeriesSpec":
        return replace(self, step_seconds=int(seconds))


TELEMETRY = SeriesSpec(
    keys=("data_group", "turbine_id"),
    time="timestamp",
    date="date",
    measures=("wind_speed", "wind_direction", "power_output"),
    step_seconds=3600,
)

# Columns of a landed telemetry line, all text.
RAW_TEXT_COLUMNS: tuple[str, ...] = (
    "timestamp",
    "turbine_id",
    "wind_speed",
    "wind_direction",
    "power_output",
)

# Columns of a typed reading, in output order.
TYPED_COLUMNS: tuple[str, ...] = (
    "source_file",
    "data_group",
    "turbine_id",
    "timestamp",
    "wind_speed",
    "wind_direction",
    "power_output",
    "date",
    "appended_at",
)
