"""Numeric expressions for null handling, dimension codes and exact monetary arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Smallest absolute value that rounds to one million and overflows decimal(8,2).
_OVERFLOW_THRESHOLD = "999999.995d"


def nan_to_null(value: str) -> Column:
    """Replace NaN with null. Spark otherwise sorts NaN above every other value."""
    return expr(f"nanvl({value}, NULL)")


def missing_to_zero(value: str) -> Column:
    """Return the value as a double, replacing null and NaN with 0."""
    return expr(f"coalesce(nanvl({value}, 0d), 0d)")


def nearest_int(value: str) -> Column:
    """Round to the nearest int, ties to even; return null for null, NaN or overflow."""
    return expr(f"try_cast(rint(nanvl({value}, NULL)) AS int)")


def code(value: str) -> Column:
    """Convert a code value to a dimension key: 0 if missing, null if it overflows an int."""
    return nearest_int(f"coalesce(nanvl({value}, 0d), 0d)")


def round_numeric(value: str, scale: int) -> Column:
    """Round to decimal(38, scale), ties away from zero; return null if not representable.

    Rounding uses the decimal string, so 1.005 becomes 1.01 although its double is slightly lower.
    """
    return expr(f"try_cast({value} AS decimal(38,{scale}))")


def measure(amount: str) -> Column:
    """Round like :func:`round_numeric` to a decimal(8,2) measure; null if missing or too large."""
    return expr(f"try_cast({amount} AS decimal(8,2))")


def _cents_sql(amount: str) -> str:
    # Comparing against the double nearest to the half cent matches the decimal cast
    # while avoiding its intermediate string conversion.
    truncated = f"bigint({amount} * 100)"
    rounds_away = f"abs({amount}) >= (abs(double({truncated})) + 0.5d) / 100"
    rounded = f"{truncated} + if({rounds_away}, if({amount} < 0, -1L, 1L), 0L)"
    return f"if(abs({amount}) < {_OVERFLOW_THRESHOLD}, {rounded}, 0L)"


def cents(amount: str) -> Column:
    """Return :func:`measure` in integer cents for fast, exact sums, with 0 in place of null."""
    return expr(_cents_sql(amount))


def cents_to_dollars(amount_cents: str) -> Column:
    """Convert integer cents to dollars as decimal(20,2)."""
    return expr(f"cast(cast({amount_cents} AS decimal(20,0)) * 0.01 AS decimal(20,2))")


def sum_of_amounts(amount: str) -> Column:
    """Sum amounts exactly using :func:`cents`, returning dollars as decimal(20,2)."""
    return cents_to_dollars(f"coalesce(sum({_cents_sql(amount)}), 0)")


def any_amount_overflows(*amounts: str) -> Column:
    """Check if any amount overflows decimal(8,2), using range predicates for Parquet pushdown."""
    predicates = [
        f"{amount} <= -{_OVERFLOW_THRESHOLD} OR ({amount} >= {_OVERFLOW_THRESHOLD} AND {amount} <= double('inf'))"
        for amount in amounts
    ]
    return expr(" OR ".join(predicates))


def rounded_mean(subtotal: str, count: str, scale: int) -> Column:
    """Aggregate subtotals and their counts into a mean, rounding only once.

    Using ``avg`` or dividing wider decimals would introduce intermediate rounding.
    """
    total = f"cast(sum({subtotal}) AS decimal(18,2))"
    return expr(f"cast(try_divide({total}, sum({count})) AS decimal(8,{scale}))")
