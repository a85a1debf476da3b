"""Exact money arithmetic.

Sums of binary doubles depend on the order Spark happens to add them, which
can flip a rank tie or an exact-zero test between runs.  Amounts are therefore
turned into exact decimal cents before summing and back into doubles only for
output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision of one money value in cents: 16 integer digits and 2 decimals.
CENTS = "decimal(18,2)"
# Exact value of a feature or quantity that may carry fractions.
EXACT = "decimal(20,6)"


def exact_cents(col: Column | str) -> Column:
    """A double amount as an exact decimal number of cents."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def exact_decimal(col: Column | str, type_: str = EXACT) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(type_)


def line_value_cents(qty: Column | str, price: Column | str) -> Column:
    """Exact ``quantity * unit price`` of one line, in cents."""
    q = F.col(qty) if isinstance(qty, str) else qty
    return q.cast("decimal(20,0)") * exact_cents(price)


def to_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
