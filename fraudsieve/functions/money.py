"""Monetary sums that do not depend on task completion order.

Amounts are stored in pounds and summed in pence. A double represents integers exactly up to
2**53, about 90 trillion pounds, so these sums are exact and refunds offset purchases to exactly 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when


def pence(amount_col: str = "transaction_amount") -> Column:
    """Convert pounds to pence, rounding off floating-point error but preserving real fractions of a penny."""
    return rint(col(amount_col) * 1e6) / 1e4


def pence_to_pounds(amount_pence: Column | str) -> Column:
    """Convert pence to pounds."""
    return (col(amount_pence) if isinstance(amount_pence, str) else amount_pence) / 100


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``. Return 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))
