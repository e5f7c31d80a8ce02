"""Threshold rules that flag suspicious events, and the severity grading.

A rule compares one metric with a threshold.  Comparisons are strict, a NULL
metric never fires, and NaN fires a ``>`` rule because Spark orders NaN above
every number.  Rules are ordered: the first that fires names the anomaly type
and the reason text.  Severity is graded separately from accuracy and speed,
whichever rule fired.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One threshold rule: ``metric <op> threshold`` flags an event."""

    name: str
    metric: str
    op: str  # ">" or "<"
    threshold: float
    anomaly_type: str
    reason_prefix: str
    reason_suffix: str = ""
    integer_value: bool = False

    def fires(self) -> Column:
        """Boolean column: the rule fires (NULL metric gives false, never NULL)."""
        metric = F.col(self.metric)
        cond = metric > F.lit(self.threshold) if self.op == ">" else metric < F.lit(self.threshold)
        return F.coalesce(cond, F.lit(False))

    def reason(self) -> Column:
        """Reason text for a row on which this rule fired."""
        fmt = "%d" if self.integer_value else "%.4f"
        return F.concat(
            F.lit(self.reason_prefix),
            F.format_string(fmt, F.col(self.metric)),
            F.lit(self.reason_suffix),
        )


# The five detection rules in priority order:
# name, metric, comparison, threshold, anomaly type, reason text around the value.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("accuracy", "accuracy", ">", 0.85, "aimbot", "accuracy="),
    Rule("reaction_time", "reaction_time_ms", "<", 100, "aimbot", "reaction_time=", "ms", integer_value=True),
    Rule("speed", "movement_speed", ">", 15.0, "speedhack", "speed=", "m/s"),
    Rule("headshot_ratio", "headshot_ratio", ">", 0.6, "aimbot", "headshot_ratio="),
    Rule("view_snap", "view_angle_change", ">", 90.0, "aimbot", "view_snap=", "deg"),
)


@dataclass(frozen=True)
class SeverityTier:
    """A severity label given when accuracy or speed exceeds its bound."""

    label: str
    accuracy_above: float
    speed_above: float


# Severity tiers, most severe first; events matching none are "medium".
DEFAULT_TIERS: tuple[SeverityTier, ...] = (
    SeverityTier("critical", 0.95, 30.0),
    SeverityTier("high", 0.90, 20.0),
)
DEFAULT_SEVERITY = "medium"

# Severity labels from most to least severe, used to pick a worst severity.
SEVERITY_ORDER: tuple[str, ...] = ("critical", "high", "medium")


def is_anomalous(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """True when any rule fires."""
    return reduce(lambda a, b: a | b, [r.fires() for r in rules])


def _first_match(rules: tuple[Rule, ...], value_of) -> Column:
    expr = None
    for rule in rules:
        expr = F.when(rule.fires(), value_of(rule)) if expr is None else expr.when(rule.fires(), value_of(rule))
    return expr


def anomaly_type(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Type named by the first rule that fires; NULL when none fires."""
    return _first_match(rules, lambda r: F.lit(r.anomaly_type))


def anomaly_reason(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Metric and value of the first rule that fires; NULL when none fires."""
    return _first_match(rules, lambda r: r.reason())


def first_rule(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Name of the first rule that fires; NULL when none fires."""
    return _first_match(rules, lambda r: F.lit(r.name))


def severity(
    tiers: tuple[SeverityTier, ...] = DEFAULT_TIERS,
    default: str = DEFAULT_SEVERITY,
) -> Column:
    """Severity graded from accuracy and movement speed."""
    acc = F.col("accuracy")
    speed = F.col("movement_speed")
    expr = None
    for tier in tiers:
        cond = F.coalesce((acc > F.lit(tier.accuracy_above)) | (speed > F.lit(tier.speed_above)), F.lit(False))
        # (NULL > x) OR true is true in three-valued logic, so coalesce only clears the all-unknown case.
        expr = F.when(cond, F.lit(tier.label)) if expr is None else expr.when(cond, F.lit(tier.label))
    return expr.otherwise(F.lit(default))


def severity_rank(col: Column | str) -> Column:
    """Rank of a severity label, 0 for the most severe; NULL for unknown labels."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, label in enumerate(SEVERITY_ORDER):
        expr = F.when(c == F.lit(label), F.lit(i)) if expr is None else expr.when(c == F.lit(label), F.lit(i))
    return expr


def severity_label(rank: Column) -> Column:
    """Inverse of :func:`severity_rank`."""
    return F.element_at(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), rank + F.lit(1))


def rule_combination(rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Names of every rule that fires, in rule order, joined by ``+``; NULL when none fires."""
    names = F.concat_ws("+", *[F.when(r.fires(), F.lit(r.name)) for r in rules])
    return F.when(is_anomalous(rules), names)
