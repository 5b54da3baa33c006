"""Column expressions shared by the loaders, the cleaning jobs and the reports.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from arboreal.schema import GIRTH, HEIGHT, HEIGHT_BANDS, NO_HEIGHT_BAND, PERCENT

ONE_TENTH = Decimal("0.1")

# Heights up to this many metres are plausible; values up to ten times as
# large were recorded in decimetres, anything above is impossible.
MAX_HEIGHT = 50
MAX_RECORDED_HEIGHT = 500
# Girths from 1 to 650 cm are plausible; values up to ten times as large were
# recorded in millimetres, anything above is impossible.
MIN_GIRTH = 1
MAX_GIRTH = 650
MAX_RECORDED_GIRTH = 6500


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(
    numerator: Column | str,
    denominator: Column | str,
    *,
    factor: int = 1,
    numerator_scale: int = 0,
    denominator_scale: int = 0,
    result: DataType = PERCENT,
) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to 2 places.

    The quotient is computed in decimals wide enough to hold at least 16
    fractional digits, so rounding it once more to two places gives the same
    answer as rounding the exact rational number.  Integer division or
    ``avg`` would go through a double and can land on the wrong side of a
    half (23 of 160 as a percentage must give 14.38, not 14.37).  A zero or
    null denominator gives null.
    """
    num = (col(numerator).cast(DecimalType(20, numerator_scale)) * F.lit(factor)).cast(
        DecimalType(20, numerator_scale)
    )
    den = col(denominator).cast(DecimalType(18, denominator_scale))
    return F.round(F.try_divide(num, den), 2).cast(result)


def percent_of(hits: Column | str, total: Column | str) -> Column:
    """100 * hits / total, exact, rounded half away from zero to 2 places."""
    return exact_ratio(hits, total, factor=100)


def repair_height(height: Column | str, result: DataType = HEIGHT) -> Column:
    """Keeps (0, 50] m, divides (50, 500] by ten, and turns anything else into null."""
    h = col(height)
    return (
        F.when((h > 0) & (h <= MAX_HEIGHT), h)
        .when((h > MAX_HEIGHT) & (h <= MAX_RECORDED_HEIGHT), F.round(h * F.lit(ONE_TENTH), 2))
        .cast(result)
    )


def repair_girth(girth: Column | str, result: DataType = GIRTH) -> Column:
    """Keeps [1, 650] cm, divides (650, 6500] by ten, and turns anything else into null."""
    g = col(girth)
    return (
        F.when((g >= MIN_GIRTH) & (g <= MAX_GIRTH), g)
        .when((g > MAX_GIRTH) & (g <= MAX_RECORDED_GIRTH), F.round(g * F.lit(ONE_TENTH), 2))
        .cast(result)
    )


def impossible_measure(height: Column | str = "altura", girth: Column | str = "perimetro") -> Column:
    """True when a measure is too large to be a scale error; never null."""
    return F.coalesce(
        (col(height) > MAX_RECORDED_HEIGHT) | (col(girth) > MAX_RECORDED_GIRTH),
        F.lit(False),
    )


def height_band(height: Column | str, null_label: str = NO_HEIGHT_BAND) -> Column:
    """Band of a height: below 5, below 10, below 20, else the tallest band.

    ``null_label`` names the band of an unmeasured tree; pass the tallest band
    to count unmeasured trees with the tallest ones.
    """
    h = col(height)
    small, medium, tall, very_tall = HEIGHT_BANDS
    return (
        F.when(h.isNull(), F.lit(null_label))
        .when(h < 5, F.lit(small))
        .when(h < 10, F.lit(medium))
        .when(h < 20, F.lit(tall))
        .otherwise(F.lit(very_tall))
    )


def band_position(band: Column | str) -> Column:
    """Sort key of a band label: small to tall, the unmeasured band last."""
    labels = F.array(*[F.lit(b) for b in (*HEIGHT_BANDS, NO_HEIGHT_BAND)])
    return F.array_position(labels, col(band))


def priority_score(
    risk: Column | str = "riesgo_caida",
    health: Column | str = "estado_sanitario",
    pruning: Column | str = "necesidad_poda",
) -> Column:
    """Urgency of a tree: risk points + health points + 1 if it needs pruning.

    Risk ALTO 3, MEDIO 2, BAJO 1; health MALO 2, REGULAR 1.  Any other value,
    including a dead tree (SECO) or a null, adds nothing.
    """
    r, h, p = col(risk), col(health), col(pruning)
    risk_points = F.when(r == "ALTO", 3).when(r == "MEDIO", 2).when(r == "BAJO", 1).otherwise(0)
    health_points = F.when(h == "MALO", 2).when(h == "REGULAR", 1).otherwise(0)
    pruning_points = F.when(p == 1, 1).otherwise(0)
    return (risk_points + health_points + pruning_points).cast("int")


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """True when a non-null number, rounded to ``scale`` places, fits DECIMAL(precision, scale)."""
    limit = Decimal(10) ** (precision - scale)
    return F.abs(F.round(value, scale)) < F.lit(float(limit))


def utc_day(moment: str | Column) -> Column:
    """The calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))
