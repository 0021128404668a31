"""Expressions for monetary amounts, which arrive as doubles and are stored as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import MONEY, MONEY_TOTAL


def cents(amount: Column) -> Column:
    """Round to two decimal places, half away from zero (1.005 gives 1.01). Return null on overflow."""
    return amount.try_cast(MONEY)


def oversized(amount: Column) -> Column:
    """Check whether an amount is non-null but does not fit the `MONEY` type. Never null."""
    return amount.isNotNull() & cents(amount).isNull()


def exact_sum(amount: Column) -> Column:
    """Sum amounts as decimals with enough precision to avoid overflow."""
    return F.sum(amount.cast(MONEY_TOTAL))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def line_total(price: Column, quantity: Column) -> Column:
    """Return the expected total of a sale: price times quantity, unrounded."""
    return price * quantity
