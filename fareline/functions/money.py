"""Amounts, means and tariffs. Sums stay exact decimals; only final ratios are computed as doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for a single fare and for a sum of fares or miles.
FARE = "decimal(6,2)"
TOTAL = "decimal(18,2)"
# Maximum tariff fare for a single ride.
FARE_CAP = Decimal("15.00")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of fares or miles, or null if there are no values."""
    return F.sum(amount).cast(TOTAL)


def or_zero(value: Column | str) -> Column:
    """Coalesce a null count or total to 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is null or zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean_fare(total_spent: Column | str, trip_count: Column | str) -> Column:
    """Return the mean fare per trip, rounded to the cent (half away from zero), or null if there are no trips."""
    return F.try_divide(total_spent, trip_count).cast(FARE)


def tariff_fare(miles: Column, cap: Decimal = FARE_CAP) -> Column:
    """Compute the capped fare for a ride of `miles` from the `base_fare` and `fare_per_mile` columns.

    If the rate or distance is null, the metered fare cannot be computed and the cap is charged.
    """
    metered_fare = F.col("base_fare") + F.col("fare_per_mile") * miles
    return F.least(metered_fare.cast(TOTAL), F.lit(cap).cast(TOTAL))
