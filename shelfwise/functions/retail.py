"""Business derivations of the retail silver tables, as Catalyst expressions.

Thresholds are arguments with the business defaults, so a team can tune them
without touching the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def account_tier(
    revenue: Column,
    employees: Column,
    enterprise: tuple[float, int] = (1e8, 5000),
    large: tuple[float, int] = (1e7, 500),
    medium: tuple[float, int] = (1e6, 50),
) -> Column:
    """Enterprise, Large, Medium or Small by revenue or head count.

    A tier is reached when either measure meets its threshold; NULL meets none.
    """

    def meets(bounds: tuple[float, int]) -> Column:
        return F.coalesce(revenue >= F.lit(bounds[0]), F.lit(False)) | F.coalesce(
            employees >= F.lit(bounds[1]), F.lit(False)
        )

    return (
        F.when(meets(enterprise), F.lit("Enterprise"))
        .when(meets(large), F.lit("Large"))
        .when(meets(medium), F.lit("Medium"))
        .otherwise(F.lit("Small"))
    )


def all_present(*cols: Column) -> Column:
    """True when every value is non-NULL (blank strings count as present); never NULL."""
    result = F.lit(True)
    for c in cols:
        result = result & c.isNotNull()
    return result


def price_tier(price: Column, luxury: float = 200, premium: float = 50, budget: float = 10) -> Column:
    """Luxury, Premium, Budget or Standard; NULL prices are Standard."""
    return (
        F.when(price >= F.lit(luxury), F.lit("Luxury"))
        .when(price >= F.lit(premium), F.lit("Premium"))
        .when(price < F.lit(budget), F.lit("Budget"))
        .otherwise(F.lit("Standard"))
    )


def needs_reorder(quantity: Column, reorder_level: Column) -> Column:
    """Stock at or below its reorder level; false when either is unknown."""
    return F.coalesce(quantity <= reorder_level, F.lit(False))


def stock_status(quantity: Column, reorder_level: Column, overstock_factor: int = 3) -> Column:
    """OVERSTOCKED above factor x level, LOW_STOCK in (0, level], OUT_OF_STOCK at 0, else NORMAL.

    The level is widened to bigint before multiplying so large levels cannot overflow.
    """
    q = quantity.cast("long")
    r = reorder_level.cast("long")
    return (
        F.when(q > r * F.lit(overstock_factor), F.lit("OVERSTOCKED"))
        .when((q > F.lit(0)) & (q <= r), F.lit("LOW_STOCK"))
        .when(q == F.lit(0), F.lit("OUT_OF_STOCK"))
        .otherwise(F.lit("NORMAL"))
    )


def stock_health_pct(quantity: Column, reorder_level: Column) -> Column:
    """Stock as a percentage of the reorder level, two decimals, ties to even.

    A zero level gives +Infinity for positive stock, -Infinity for negative
    stock and NULL for zero stock, as floating-point division does.
    """
    q = quantity.cast("double")
    r = reorder_level.cast("double")
    pct = F.rint(q / r * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0)
    return (
        F.when(q.isNull() | r.isNull(), F.lit(None).cast("double"))
        .when(r != F.lit(0.0), pct)
        .when(q > F.lit(0.0), F.lit(float("inf")))
        .when(q < F.lit(0.0), F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )
