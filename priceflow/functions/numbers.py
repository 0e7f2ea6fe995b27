"""Numeric parsing and exact price arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceflow.functions.text import trim_whitespace, whole, extract_full_match
from priceflow.tables import MONEY

# Stricter than Spark's casts, which also accept "nan", "inf", "1.5d" and non-ASCII digits.
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_DIGITS}(?:[eE][+-]?[0-9]++)?"


def _is_number(text: Column | str) -> Column:
    return F.rlike(text, F.lit(whole(_NUMBER)))


def is_positive_finite(value: Column) -> Column:
    """Check whether a double is positive and finite. Spark orders NaN above infinity, so NaN is rejected too."""
    return (value > 0) & (value < float("inf"))


def finite_double(text: Column | str) -> Column:
    """Parse text as a double, returning null if it is malformed or overflows."""
    value = trim_whitespace(text).try_cast("double")
    return F.when(_is_number(text) & (F.abs(value) < float("inf")), value)


def amount(text: Column | str) -> Column:
    """Parse text as a `MONEY` decimal with half-up rounding, returning null on overflow."""
    # Exact rescaling would hang on values like 1e-999999999, so long exponents are parsed as doubles.
    decimal_value = extract_full_match(
        text, _DIGITS + r"(?:[eE][+-]?0*[0-9]{1,4})?"
    ).try_cast(MONEY)
    return F.coalesce(
        decimal_value,
        F.when(_is_number(text) & (trim_whitespace(text).try_cast("double") == 0), 0),
    )


def quoted_price(text: Column | str) -> Column:
    """Parse a scraped price, ignoring commas and ASCII spaces used as thousands separators."""
    return amount(F.replace(F.replace(text, F.lit(",")), F.lit(" ")))


def parse_decimal_half_even(text: Column | str, scale: int) -> Column:
    """Parse a number and round it to `scale` decimal places using half-even (banker's) rounding.

    Rounding uses the decimal digits rather than their binary approximation, so 2.675 is a tie and rounds to 2.68.
    """
    mantissa = F.regexp_replace(text, r"[eE].*|[^0-9.]", "")
    digit_count = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0")))
    exponent = F.zeroifnull(
        F.regexp_substr(text, F.lit("(?<=[eE])[+-]?[0-9]+")).try_cast("double")
    )
    input_scale = digit_count - F.length(F.substring_index(mantissa, ".", 1)) - exponent
    trimmed = trim_whitespace(text)
    value = trimmed.try_cast("double")
    # A tie requires exactly `scale + 1` decimal places. Otherwise, half-even and half-up give the same result.
    rounded = (
        F.when(F.abs(value) < 1e-38, 0)
        .when(
            input_scale == scale + 1,
            F.bround(trimmed.try_cast(f"decimal(37,{scale + 1})"), scale),
        )
        .otherwise(trimmed.try_cast(f"decimal(37,{scale})"))
    )
    # Most values need no rounding. Nor do those that overflow a decimal, where doubles have no fractional precision.
    fits_scale = F.rlike(
        text, F.lit(whole(rf"-?[0-9]{{1,38}}(?:\.[0-9]{{0,{scale}}})?"))
    )
    return F.when(fits_scale, value).when(
        _is_number(text), F.coalesce(rounded.cast("double"), finite_double(text))
    )


def exact_change_percent(price: Column, previous_price: Column) -> Column:
    """Return the percent change from a positive `previous_price`, to two decimals with ties rounded away from zero.

    Doubles are accurate enough except for very large changes and near-ties. Decimal division also has limited
    precision, so those cases subtract the remainder first to make the division exact.
    """
    change = price - previous_price
    approx_bps = F.abs(change.cast("double")) / previous_price.cast("double") * 10000
    is_safe_to_round = (approx_bps < 1e9) & (F.abs(approx_bps % 1 - 0.5) > 1e-5)
    dividend = F.abs(change) * 20000 + previous_price
    divisor = previous_price * 2
    exact_bps = ((dividend - dividend % divisor) / divisor).cast("decimal(24,0)")
    change_bps = F.when(is_safe_to_round, F.rint(approx_bps).cast("bigint")).otherwise(
        exact_bps
    )
    return (
        change_bps * F.when(change < 0, Decimal("-0.01")).otherwise(Decimal("0.01"))
    ).cast("decimal(24,2)")
