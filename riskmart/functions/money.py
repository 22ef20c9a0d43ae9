"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskmart.schemas import MONEY_TOTAL_TYPE

INCOME = "IF(transaction_type = 'INCOME', amount, 0)"
OUTCOME = "IF(transaction_type = 'OUTCOME', amount, 0)"


def as_total(amount: str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, treating null as zero."""
    return expr(f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL_TYPE})")


def total(amount: str) -> Column:
    """Sum an amount as ``MONEY_TOTAL_TYPE``, returning zero for empty input."""
    return as_total(f"sum({amount})")


def share(numerator: str, denominator: str) -> Column:
    """Return a floating-point ratio, or null if the denominator is zero.

    Dividing two high-precision decimals would keep only six decimal places.
    """
    return expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def rounded_quotient_sql(dividend: str, divisor: str, scale: int) -> str:
    """Return SQL for ``dividend / divisor`` rounded once (HALF_UP), or null for a zero divisor.

    Decimal division already rounds to six places, and double rounding can change the last digit.
    Subtracting the remainder first truncates the quotient to ``scale + 1`` decimal places, which
    Spark computes exactly.
    """
    dividend_sql = f"CAST({dividend} AS decimal(34,2))"
    divisor_sql = f"nullif(CAST({divisor} AS decimal(30,2)), 0)"
    quantum = Decimal(1).scaleb(-scale - 1)
    return f"round(({dividend_sql} - {dividend_sql} % ({divisor_sql} * {quantum:f})) / {divisor_sql}, {scale})"
