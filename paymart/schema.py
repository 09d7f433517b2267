"""Schemas of the operational tables: columns, types and constraints.

Parquet does not enforce these constraints. Readers get their types from this module, and the data
quality checks and the loader derive their validations from the same definitions.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from graphlib import TopologicalSorter

# Sentinel for timestamp columns that default to the load time.
LOAD_TIME = object()

# Allowed values for enum columns.
RISK_TIERS = ("LOW", "MEDIUM", "HIGH")
CUSTOMER_SEGMENTS = ("NEW", "RETURNING", "PREMIUM", "FREQUENT")
METHOD_NAMES = ("UPI", "CREDIT_CARD", "DEBIT_CARD", "NET_BANKING", "WALLET")
METHOD_GROUPS = ("UPI", "CARD", "BANK_BASED", "WALLET")
BANK_TYPES = ("PUBLIC", "PRIVATE", "SMALL_FINANCE", "FOREIGN")
FAILURE_CATEGORIES = (
    "CUSTOMER_SIDE",
    "BANK_SIDE",
    "MERCHANT_SIDE",
    "GATEWAY_SIDE",
    "NETWORK_SIDE",
    "UNKNOWN",
)
INTENT_STATUSES = (
    "CREATED",
    "PROCESSING",
    "SUCCEEDED",
    "FAILED",
    "CANCELLED",
    "EXPIRED",
)
TRANSACTION_STATUSES = ("INITIATED", "SUCCESS", "FAILED", "PENDING", "CANCELLED")
ATTEMPT_STATUSES = ("SUCCESS", "FAILED", "TIMEOUT", "PENDING")
REFUND_STATUSES = ("INITIATED", "PROCESSED", "FAILED", "PENDING")
REFUND_REASONS = (
    "CUSTOMER_REQUEST",
    "ORDER_CANCELLED",
    "DUPLICATE_PAYMENT",
    "FRAUD",
    "OTHER",
)
SETTLEMENT_STATUSES = ("PENDING", "SETTLED", "FAILED")


@dataclass(frozen=True)
class Field:
    """A column definition. `bound` is a range check such as ``> 0``; `parent` is the table a foreign key references."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    bound: str | None = None
    parent: str | None = None
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table definition. The first `key_width` columns form the primary key; `amount` is the control total column."""

    name: str
    fields: tuple[Field, ...]
    key_width: int = 1
    amount: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_width]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _string_field(name: str, max_length: int | None = None, **constraints) -> Field:
    return Field(name, "string", max_length=max_length, **constraints)


def _money_field(name: str, precision: int, **constraints) -> Field:
    return Field(name, f"decimal({precision},2)", **constraints)


def _timestamp_field(name: str, **constraints) -> Field:
    return Field(name, "timestamp_ntz", **constraints)


_IS_ACTIVE = Field("is_active", "boolean", default=True)
_CURRENCY = _string_field("currency", 5, default="INR")
_CREATED_AT = _timestamp_field("created_at", default=LOAD_TIME)
_UPDATED_AT = _timestamp_field("updated_at", default=LOAD_TIME)

MERCHANTS = Table(
    "merchants",
    (
        _string_field("merchant_id", 20),
        _string_field("merchant_name", 100),
        _string_field("merchant_category", 50),
        _string_field("merchant_city", 50, required=False),
        _string_field("merchant_state", 50, required=False),
        _string_field("merchant_country", 50, default="India"),
        Field("onboarding_date", "date"),
        _string_field("risk_tier", 10, allowed=RISK_TIERS),
        _IS_ACTIVE,
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

CUSTOMERS = Table(
    "customers",
    (
        _string_field("customer_id", 20),
        _string_field("customer_city", 50, required=False),
        _string_field("customer_state", 50, required=False),
        _string_field("customer_country", 50, default="India"),
        _string_field("customer_segment", 20, allowed=CUSTOMER_SEGMENTS),
        _CREATED_AT,
        _UPDATED_AT,
    ),
)

PAYMENT_METHODS = Table(
    "payment_methods",
    (
        _string_field("payment_method_id", 20),
        _string_field("method_name", 30, allowed=METHOD_NAMES),
        _string_field("method_group", 20, allowed=METHOD_GROUPS),
        _IS_ACTIVE,
    ),
)

BANKS = Table(
    "banks",
    (
        _string_field("bank_id", 20),
        _string_field("bank_name", 100),
        _string_field("bank_type", 20, allowed=BANK_TYPES),
        _string_field("country", 50, default="India"),
        _IS_ACTIVE,
    ),
)

FAILURE_CODES = Table(
    "failure_codes",
    (
        _string_field("failure_code", 50),
        _string_field("failure_category", 20, allowed=FAILURE_CATEGORIES),
        _string_field("failure_description"),
        Field("is_retryable", "boolean", default=False),
        _CREATED_AT,
    ),
)

PAYMENT_INTENTS = Table(
    "payment_intents",
    (
        _string_field("payment_intent_id", 30),
        _string_field("merchant_id", 20, parent="merchants"),
        _string_field("customer_id", 20, parent="customers"),
        _money_field("requested_amount", 12, bound="> 0"),
        _CURRENCY,
        _string_field("intent_status", 20, allowed=INTENT_STATUSES),
        _CREATED_AT,
        _timestamp_field("expires_at", required=False),
        _UPDATED_AT,
    ),
    amount="requested_amount",
)

PAYMENT_TRANSACTIONS = Table(
    "payment_transactions",
    (
        _string_field("transaction_id", 30),
        _string_field("payment_intent_id", 30, parent="payment_intents"),
        _string_field("merchant_id", 20, parent="merchants"),
        _string_field("customer_id", 20, parent="customers"),
        _string_field("payment_method_id", 20, parent="payment_methods"),
        _string_field("bank_id", 20, parent="banks", required=False),
        _money_field("amount", 12, bound="> 0"),
        _CURRENCY,
        _string_field("transaction_status", 20, allowed=TRANSACTION_STATUSES),
        _timestamp_field("transaction_timestamp", default=LOAD_TIME),
        _timestamp_field("completed_at", required=False),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    amount="amount",
)

PAYMENT_ATTEMPTS = Table(
    "payment_attempts",
    (
        _string_field("attempt_id", 30),
        _string_field("transaction_id", 30, parent="payment_transactions"),
        _string_field("gateway_provider", 50),
        _string_field("attempt_status", 20, allowed=ATTEMPT_STATUSES),
        _string_field("failure_code", 50, parent="failure_codes", required=False),
        Field("latency_ms", "int", bound=">= 0", required=False),
        _timestamp_field("attempted_at", default=LOAD_TIME),
        _CREATED_AT,
    ),
)

REFUNDS = Table(
    "refunds",
    (
        _string_field("refund_id", 30),
        _string_field("transaction_id", 30, parent="payment_transactions"),
        _string_field("merchant_id", 20, parent="merchants"),
        _money_field("refund_amount", 12, bound="> 0"),
        _CURRENCY,
        _string_field("refund_status", 20, allowed=REFUND_STATUSES),
        _string_field("refund_reason", 50, allowed=REFUND_REASONS),
        _timestamp_field("refund_timestamp", default=LOAD_TIME),
        _timestamp_field("processed_at", required=False),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    amount="refund_amount",
)

SETTLEMENTS = Table(
    "settlements",
    (
        _string_field("settlement_id", 30),
        _string_field("merchant_id", 20, parent="merchants"),
        Field("settlement_period_start", "date"),
        Field("settlement_period_end", "date"),
        Field("settlement_date", "date", required=False),
        _money_field("gross_payment_amount", 14, default=0),
        _money_field("refund_deductions", 14, default=0),
        _money_field("chargeback_deductions", 14, default=0),
        _money_field("platform_fee", 14, default=0),
        _money_field("tax_amount", 14, default=0),
        _money_field("net_settlement_amount", 14, default=0),
        _string_field("settlement_status", 20, allowed=SETTLEMENT_STATUSES),
        _CREATED_AT,
        _UPDATED_AT,
    ),
    amount="gross_payment_amount",
)

SETTLEMENT_TRANSACTIONS = Table(
    "settlement_transactions",
    (
        _string_field("settlement_id", 30, parent="settlements"),
        _string_field("transaction_id", 30, parent="payment_transactions"),
        _money_field("gross_amount", 12),
        _money_field("fee_amount", 12, default=0),
        _money_field("tax_amount", 12, default=0),
        _money_field("net_amount", 12),
        _CREATED_AT,
    ),
    key_width=2,
    amount="gross_amount",
)

KNOWLEDGE_DOCS = Table(
    "knowledge_docs",
    (_string_field("source"), _string_field("document_type"), _string_field("text")),
)
RETRIEVAL_CASES = Table(
    "retrieval_cases",
    (
        Field("case_id", "bigint"),
        _string_field("question"),
        _string_field("expected_topic"),
    ),
)
EMBEDDINGS = Table(
    "embeddings",
    (
        Field("vec_id", "bigint"),
        Field("embedding", "array<float>", required=False),
        Field("label", "int", required=False),
    ),
)

# Source tables from the payment system. Settlement line items are produced by a settlement run instead.
PAYMENT_TABLES = (
    MERCHANTS,
    CUSTOMERS,
    PAYMENT_METHODS,
    BANKS,
    FAILURE_CODES,
    PAYMENT_INTENTS,
    PAYMENT_TRANSACTIONS,
    PAYMENT_ATTEMPTS,
    REFUNDS,
    SETTLEMENTS,
)
OPERATIONAL_TABLES = {
    table.name: table for table in (*PAYMENT_TABLES, SETTLEMENT_TRANSACTIONS)
}


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables into topologically sorted levels, parents first. Tables within a level are independent."""
    by_name = {table.name: table for table in tables}
    sorter = TopologicalSorter(
        {
            name: [key.parent for key in table.foreign_keys if key.parent in by_name]
            for name, table in by_name.items()
        }
    )
    sorter.prepare()
    levels = []
    while sorter.is_active():
        ready = sorter.get_ready()
        levels.append([by_name[name] for name in ready])
        sorter.done(*ready)
    return levels
