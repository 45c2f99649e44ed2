"""Validation rules as data.

A rule is a name and a SQL predicate that is true when a row *breaks* it.
An expectation is a name and a SQL predicate that must *hold*; unknown
(NULL) counts as failing.  Predicates are kept as SQL text so a rule set can
be declared without a running session, stored in configuration, and applied
in one projection with no user-defined function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named check; ``broken`` is SQL that is true when a row violates it."""

    name: str
    broken: str

    def column(self) -> Column:
        return F.expr(self.broken)


@dataclass(frozen=True)
class Expectation:
    """A named SQL predicate that a row must satisfy; NULL fails."""

    name: str
    holds: str

    def column(self) -> Column:
        """True when the predicate holds; false when false or unknown."""
        return F.coalesce(F.expr(self.holds), F.lit(False))


def not_null_rule(column: str) -> Rule:
    return Rule(f"missing_{column}", f"`{column}` IS NULL")


def below_rule(column: str, bound: float, name: str) -> Rule:
    """Broken when the value is strictly below ``bound``."""
    return Rule(name, f"`{column}` < {bound}")


def above_rule(column: str, bound: float, name: str) -> Rule:
    """Broken when the value is strictly above ``bound``.

    Spark orders NaN above every number, so NaN breaks every upper bound.
    """
    return Rule(name, f"`{column}` > {bound}")


def first_broken(rules: tuple[Rule, ...] | list[Rule]) -> Column:
    """Name of the first rule a row breaks, in list order; NULL if none."""
    return F.coalesce(*[F.when(r.column(), F.lit(r.name)) for r in rules])


def all_hold(expectations: tuple[Expectation, ...] | list[Expectation]) -> Column:
    """True when every expectation holds."""
    cond = F.lit(True)
    for e in expectations:
        cond = cond & e.column()
    return cond


# The eleven telemetry validation rules in priority order, each with the
# reason it writes.  Values on a bound are valid.
TELEMETRY_RULES: tuple[Rule, ...] = (
    not_null_rule("timestamp"),
    not_null_rule("turbine_id"),
    not_null_rule("wind_speed"),
    not_null_rule("wind_direction"),
    not_null_rule("power_output"),
    below_rule("wind_speed", 0, "negative_wind_speed"),
    above_rule("wind_speed", 60, "wind_speed_out_of_range"),
    below_rule("wind_direction", 0, "negative_wind_direction"),
    above_rule("wind_direction", 360, "wind_direction_out_of_range"),
    below_rule("power_output", 0, "negative_power_output"),
    above_rule("power_output", 10, "power_output_out_of_range"),
)

# The four named expectations the layered job drops rows on.  They do not
# check the device id.
TELEMETRY_EXPECTATIONS: tuple[Expectation, ...] = (
    Expectation("valid_timestamp", "`timestamp` IS NOT NULL"),
    Expectation("valid_wind_speed_range", "`wind_speed` BETWEEN 0 AND 60"),
    Expectation("valid_wind_direction_range", "`wind_direction` BETWEEN 0 AND 360"),
    Expectation("valid_power_output_range", "`power_output` BETWEEN 0 AND 10"),
)

REASON_NAMES: tuple[str, ...] = tuple(r.name for r in TELEMETRY_RULES)
