"""Rule-based labels as native CASE WHEN expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlens import presets


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_label(
    c: str | Column,
    cut: float = presets.COAST_LONGITUDE,
    above: str = "Coastal",
    other: str = "Inland",
) -> Column:
    """`above` where the value is strictly greater than `cut`, else `other` (NULL included)."""
    return F.when(_col(c) > F.lit(cut), F.lit(above)).otherwise(F.lit(other))


def location_type(longitude: str | Column = "Longitude") -> Column:
    """Coastal east of the coast line (longitude above -78), Inland otherwise."""
    return threshold_label(longitude)


def ordinal_code(c: str | Column, order: Sequence[str] = presets.CONDITION_ORDER) -> Column:
    """Position of the value in `order` (0-based); anything else is NULL. Case matters."""
    v = _col(c)
    expr = None
    for i, label in enumerate(order):
        expr = (F.when(v == label, F.lit(i)) if expr is None else expr.when(v == label, F.lit(i)))
    return expr.cast("int")


def restrict_to(c: str | Column, allowed: Sequence[str]) -> Column:
    """The value if it is exactly one of `allowed`, else NULL."""
    v = _col(c)
    return F.when(v.isin(list(allowed)), v)


def _bound(v: Column, low, high, inclusive: bool) -> Column:
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((v >= F.lit(low)) if inclusive else (v > F.lit(low)))
    if high is not None:
        cond = cond & ((v <= F.lit(high)) if inclusive else (v < F.lit(high)))
    # A comparison with NaN counts as false.
    return cond & ~F.isnan(v)


def rule_label(
    rules: Sequence[tuple[Mapping[str, tuple], str]],
    inputs: Mapping[str, str | Column],
    default: str,
) -> Column:
    """First matching rule wins; a rule is a mapping of input name to (low, high, inclusive).

    Comparisons with NULL are false (coalesced), so rows with missing inputs fall through.
    """
    expr = None
    for bounds, label in rules:
        cond = F.lit(True)
        for name, (low, high, inclusive) in bounds.items():
            v = _col(inputs[name]).cast("double")
            cond = cond & F.coalesce(_bound(v, low, high, inclusive), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def risk_label(
    rules: Sequence[tuple[Mapping[str, tuple], str]] = presets.RISK_RULES,
    inputs: Mapping[str, str | Column] = presets.RISK_INPUTS,
    default: str = presets.RISK_UNKNOWN,
) -> Column:
    """Maintenance risk from age, traffic, precipitation and temperature."""
    return rule_label(rules, inputs, default)


def band(c: str | Column, cuts: Sequence[float]) -> Column:
    """0 below the first cut, 1 below the second, ..., len(cuts) at or above the last."""
    v = _col(c)
    expr = None
    for i, cut in enumerate(cuts):
        cond = v < F.lit(cut)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(cuts))).cast("int")


def traffic_band(
    c: str | Column = "Average_Daily_Traffic", cuts: Sequence[float] = presets.TRAFFIC_BAND_CUTS
) -> Column:
    """Traffic level: 0 below 1,200 vehicles a day, 1 below 15,000, 2 below 120,000, else 3."""
    return band(c, cuts)
