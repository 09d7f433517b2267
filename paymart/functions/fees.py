"""Column expressions for the platform's currency, fee and settlement rules."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from paymart.rules import COUNTRY_CURRENCY

# Maximum merchant ID length in a 30-character settlement ID, after the prefix, month and separator.
_MERCHANT_PART = 20


def get_country_currency(country_col: str) -> Column:
    """Map the merchant's country in `country_col` to its currency, or null if the country is unmapped."""
    when_clauses = " ".join(
        f"WHEN {country!r} THEN {currency!r}"
        for country, currency in COUNTRY_CURRENCY.items()
    )
    return F.expr(f"CASE {country_col} {when_clauses} END")


def calculate_fee(amount_col: str, rate: Decimal | float | str) -> Column:
    """Multiply `amount_col` by `rate` exactly, then round to cents with ties away from zero."""
    return F.round(F.col(amount_col) * F.lit(Decimal(str(rate))), 2)


def settlement_id(merchant_col: str, period_start_col: str) -> Column:
    """Build a merchant's monthly settlement ID, such as ``SET202407_MER_0000000042``.

    The ID depends only on the merchant and month, so line items derive it without a join and it is stable
    across reruns. An overlong merchant ID is replaced by its truncated SHA-256 hash, with ``#`` as the separator.
    """
    merchant_suffix = F.when(
        F.length(merchant_col) <= _MERCHANT_PART, F.concat(F.lit("_"), merchant_col)
    ).otherwise(
        F.concat(F.lit("#"), F.substring(F.sha2(merchant_col, 256), 1, _MERCHANT_PART))
    )
    month_key = F.year(period_start_col) * 100 + F.month(period_start_col)
    return F.concat(F.lit("SET"), month_key.cast("string"), merchant_suffix)
