"""Column expressions for exactly rounded ratios and their confidence intervals."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, nullif, pmod, sqrt, when


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def rounded_ratio(
    numerator: Column | str, count: Column | str, digits: int, scale: int = 1
) -> Column:
    """Return ``scale * numerator / count`` rounded half away from zero, or null if ``count`` is 0.

    Rounding uses integer arithmetic because a double cannot represent a value like 1.005 exactly.
    """
    factor = 10**digits
    scaled = _to_column(numerator).cast("decimal(20,0)") * (2 * factor * scale)
    count = nullif(_to_column(count), lit(0))
    return (
        call_function(
            "div", scaled + when(scaled < 0, -count).otherwise(count), count * 2
        )
        / factor
    )


def percent(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up, or null if ``total`` is 0."""
    return rounded_ratio(part, total, digits, scale=100)


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the Wilson score bounds, pinned to 0 with no successes and to 1 with no failures."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes * ((trials - successes) / trials) + z * z / 4)
    denominator = trials + z * z
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper
