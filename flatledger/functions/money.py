"""Price-per-square-metre calculations and rounding. The expressions read the `price` and `area` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

# Listings at or below this price per square metre are treated as fake.
FAKE_PRICE_PER_SQM_THRESHOLD = 50_000
# A price drop must exceed this amount to be reported.
MIN_DROP = 100_000

# The decimal price per square metre has scale 11, so its mean is accurate to 10 places. The mean is rounded to that
# scale before rounding to whole roubles; otherwise an exact half could round in either direction.
_TRUSTED_DECIMALS = 10


def is_fake() -> Column:
    """Flag implausibly cheap listings using an exact comparison; null without a price or an area."""
    return expr(
        f"CASE WHEN area != 0 THEN price <= {FAKE_PRICE_PER_SQM_THRESHOLD} * area END"
    )


def price_per_sqm_double() -> Column:
    """Compute the price per square metre in double precision; null unless the area is positive."""
    return expr("CASE WHEN area > 0 THEN double(price) / double(area) END")


def price_per_sqm_nearest_double() -> Column:
    """Return the double nearest to the exact ratio. Unlike `price_per_sqm_double`, equal ratios give equal doubles."""
    return expr(
        "CASE WHEN area > 0 THEN double(price) * 100 / rint(double(area) * 100) END"
    )


def price_per_sqm_decimal() -> Column:
    """Compute the price per square metre as a decimal, so sums don't depend on row order."""
    return expr("CASE WHEN area > 0 THEN CAST(price AS DECIMAL(19, 0)) / area END")


def rounded_mean_price_per_sqm(total: Column, count: Column) -> Column:
    """Compute the mean of decimal prices per square metre, rounded half away from zero; null if there are none."""
    return F.round(F.round(try_divide(total, count), _TRUSTED_DECIMALS)).try_cast(
        "bigint"
    )


def rounded_median_price_per_sqm() -> Column:
    """Compute the median from the middle rows `low` and `high`, rounded half to even using integer arithmetic."""
    low_area, high_area = (
        f"CAST({row}.area * 100 AS DECIMAL(10, 0))" for row in ("low", "high")
    )
    dividend = f"CAST(50 * (low.price * {high_area} + high.price * {low_area}) AS DECIMAL(32, 0))"
    divisor = f"({low_area} * {high_area})"
    remainder = f"pmod({dividend}, {divisor})"
    quotient = f"CAST(({dividend} - {remainder}) / {divisor} AS DECIMAL(32, 0))"
    rounds_up = f"2 * {remainder} > {divisor} OR 2 * {remainder} = {divisor} AND pmod({quotient}, 2) = 1"
    return expr(f"try_cast({quotient} + int({rounds_up}) AS BIGINT)")


def percent_change(new: str, old: str) -> Column:
    """Compute the unrounded percentage change from `old` to `new`; null unless `old` is positive."""
    return expr(f"CASE WHEN {old} > 0 THEN 100 * (double({new}) - {old}) / {old} END")


def is_price_drop(min_drop: int = MIN_DROP) -> Column:
    """Check whether `new_price` is positive and more than `min_drop` below `old_price`."""
    return expr(f"new_price > 0 AND try_subtract(old_price, new_price) > {min_drop:d}")


def price_drop_columns() -> dict[str, Column]:
    """Return columns for the drop from `old_price` to `new_price`, in roubles and as a percentage."""
    percent = (
        "round(100 * CAST(old_price - new_price AS DECIMAL(19, 0)) / old_price, 2)"
    )
    return {
        "drop_abs": expr("old_price - new_price"),
        "drop_percent": expr(f"CAST({percent} AS DECIMAL(6, 2))"),
    }
