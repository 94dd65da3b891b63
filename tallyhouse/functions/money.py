"""Currency conversion, plus sums and division that are deterministic regardless of partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    create_map,
    format_string,
    lit,
    raise_error,
    rint,
    signum,
    try_element_at,
    when,
)

EUR_AMOUNT = "decimal(14,2)"
_CENTS_LIMIT = 1e14


def lookup_fixed_rate(currency: Column, rates: Mapping[str, float]) -> Column:
    """Look up a currency's exchange rate in a small literal map; null if not found."""
    entries = (
        lit(item) for code, rate in rates.items() for item in (code, float(rate))
    )
    return try_element_at(create_map(*entries), currency)


def to_eur(amount: Column, rate: Column, *, strict: bool = True) -> Column:
    """Convert to EUR and round to cents.

    The product is computed in doubles and rounded half-even to match previously published figures:
    at 0.23, 1.50 gives 0.34 and 5.50 gives 1.27. Downstream amounts are decimals. An amount that
    overflows the warehouse type fails the job, or becomes null if ``strict`` is false.
    """
    cents = rint(amount * rate * 100)
    overflow_error = raise_error(
        format_string(f"%s does not fit {EUR_AMOUNT} in EUR", amount)
    )
    return when(
        F.abs(cents) >= _CENTS_LIMIT, overflow_error if strict else None
    ).otherwise(from_minor_units(cents.cast("bigint"), 14, 2))


def from_minor_units(units: Column, precision: int, scale: int) -> Column:
    """Convert an integer amount in minor units, such as cents, to a decimal."""
    return (units * Decimal(1).scaleb(-scale)).cast(f"decimal({precision},{scale})")


def money_sum(amount: Column | str, precision: int = 20) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return money_or_zero(F.sum(amount), precision)


def money_or_zero(amount: Column | str, precision: int = 20) -> Column:
    """Cast an amount to a decimal of the given precision, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(f"decimal({precision},2)")


def divide_and_round(
    dividend: Column, count: Column, precision: int, scale: int
) -> Column:
    """Divide by a count and round once, half away from zero; null if the count is 0.

    Decimal division would round to its own scale first, and double rounding can be off by one unit.
    """
    units = call_function("div", F.abs(dividend) * (2 * 10**scale) + count, count * 2)
    signed_units = units * signum(dividend).cast("bigint")
    return when(count > 0, from_minor_units(signed_units, precision, scale))
