"""Reusable Column expressions (JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafline.functions.vocab import HEALTH_CLASSES

# A JSON number, or the text of a quoted decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

IMAGE_SUFFIX = r"(?i)\.(png|jpe?g)$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values (and nulls) pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def decimal_or_null(text: Column) -> Column:
    """Cast text that spells a decimal number to double, anything else to null."""
    return F.when(text.rlike(DECIMAL_TEXT), text.cast("double"))


def in_range(value: Column, low: float | None, high: float | None) -> Column:
    """True when value lies inside [low, high]; an open end is unchecked."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (value >= F.lit(low))
    if high is not None:
        cond = cond & (value <= F.lit(high))
    return cond


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp into [low, high] keeping null as null (least/greatest skip nulls)."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high)))


def argmax(values: Column) -> Column:
    """Zero-based position of the largest element, ties to the lowest; null for null."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def class_name(class_id: Column, names: Sequence[str] = HEALTH_CLASSES) -> Column:
    """Name of a zero-based class id, null when out of range or null."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), class_id + 1)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def trim_space(text: Column) -> Column:
    """Strip surrounding white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def stable_hash(*cols: Column | str) -> Column:
    """A 64-bit hash that is the same on every run, node and partitioning."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
