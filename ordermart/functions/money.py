"""Exact money arithmetic.

Doubles are converted to decimals through their shortest decimal form, so
3 x 0.335 is exactly 1.005 and rounds half up to 1.01.  Sums are taken on
decimals, so totals do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double has 17 significant digits at most, so prices below 1e10 keep all their decimals in the
# first type and larger ones in the second.  Line amounts and sums keep ten decimals.
PRICE_DECIMALS = ("decimal(27,17)", "decimal(27,7)")
AMOUNT_DECIMAL = "decimal(30,10)"


def exact(c: Column) -> Column:
    """A double as an exact decimal of its shortest form.

    An amount of 1e20 or more, or one that is no number, fails the query: left out silently,
    it would make a total wrong.
    """
    value = c.try_cast(AMOUNT_DECIMAL)
    return F.when(c.isNotNull() & value.isNull(), F.raise_error(
        F.concat(F.lit("amount out of range for exact sums: "), c.cast("string")))).otherwise(value)


def line_amount(quantity: Column, price: Column, scale: int | None = 2) -> Column:
    """Units times price as a double; rounded half up to ``scale`` unless None."""
    if scale is None:
        return (quantity.cast("double") * price).cast("double")
    products = [F.round(quantity.cast("decimal(10,0)") * price.try_cast(t), scale).cast("double") for t in PRICE_DECIMALS]
    return F.coalesce(*products, quantity.cast("double") * price)


def exact_line_amount(quantity: Column, price: Column) -> Column:
    """Units times price as a decimal, the price in its shortest form; an amount too large for it fails the query."""
    value = F.coalesce(*[(quantity.cast("decimal(10,0)") * price.try_cast(t)).try_cast("decimal(38,17)") for t in PRICE_DECIMALS])
    missing = quantity.isNotNull() & price.isNotNull() & value.isNull()
    return F.when(missing, F.raise_error(F.concat(F.lit("line amount out of range for exact sums: "), quantity.cast("string"),
                                                  F.lit(" x "), price.cast("string")))).otherwise(value)


def money_sum(c: Column, scale: int = 2) -> Column:
    """Exact sum of a double column, rounded half up; NULL when all are NULL."""
    return F.round(F.sum(exact(c)), scale).cast("double")
