"""The platform's business constants."""

from datetime import date
from decimal import Decimal

# Trading currency by merchant country.
COUNTRY_CURRENCY = {
    "United States": "USD",
    "United Kingdom": "GBP",
    "Germany": "EUR",
    "India": "INR",
    "Australia": "AUD",
    "Singapore": "SGD",
    "Japan": "JPY",
}

# The platform fee rate applies to the gross amount; the tax rate applies to the fee.
FEE_RATE = Decimal("0.02")
TAX_RATE = Decimal("0.18")

INTENT_LIFETIME_MINUTES = 30
PAYOUT_SLA_DAYS = 3

# Default start and end dates (inclusive) of the warehouse date dimension. Jobs can override them.
REPORTING_CALENDAR = (date(2024, 6, 1), date(2025, 5, 31))

FAILED_ATTEMPT_STATUSES = ("FAILED", "TIMEOUT")
OPEN_TRANSACTION_STATUSES = ("INITIATED", "PENDING")
