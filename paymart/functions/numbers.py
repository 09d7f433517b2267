"""Column expressions for ratios with exact rounding.

Floating-point division can misround ties such as 0.575, so these functions use integer arithmetic
and round ties away from zero. They take column names and return null on division by zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"


def _rounded_quotient_sql(numerator: str, divisor: str, factor: int) -> str:
    """Build the SQL for ``numerator * factor / divisor``, rounded to the nearest integer."""
    doubled_numerator = f"CAST({numerator} AS DECIMAL(28,2)) * {2 * factor}"
    return f"(({doubled_numerator} + IF({numerator} < 0, -1, 1) * ABS({divisor})) DIV NULLIF(2 * {divisor}, 0))"


def percent(value_col: str, total_col: str) -> Column:
    """Return `value_col` as a percentage of `total_col`, rounded to two decimal places."""
    return F.expr(f"{_rounded_quotient_sql(value_col, total_col, 10_000)} / 100")


def mean(total_col: str, count_col: str, decimals: int) -> Column:
    """Return ``total_col / count_col`` as a double, rounded to `decimals` places."""
    return F.expr(
        f"{_rounded_quotient_sql(total_col, count_col, 10**decimals)} / {10**decimals}"
    )


def rounded_mean(total_col: str, count_col: str) -> Column:
    """Return ``total_col / count_col``, rounded to the nearest integer."""
    return F.expr(_rounded_quotient_sql(total_col, count_col, 1))


def mean_amount(total_col: str, count_col: str) -> Column:
    """Return ``total_col / count_col`` as a monetary amount, rounded to cents."""
    return F.expr(
        f"CAST({_rounded_quotient_sql(total_col, count_col, 100)} * 0.01 AS {AMOUNT_TYPE})"
    )


def money_or_zero(total_col: Column | str) -> Column:
    """Cast a monetary total to `MONEY_TOTAL_TYPE`, replacing null with 0.00."""
    return F.coalesce(total_col, F.lit(0)).cast(MONEY_TOTAL_TYPE)
