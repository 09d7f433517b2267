"""Builders for small test tables. All names, texts and amounts are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from paymart import schema
from paymart.schema import Field, Table

NOON = datetime(2024, 7, 10, 12)

_TABLES = (
    *schema.PAYMENT_TABLES,
    schema.KNOWLEDGE_DOCS,
    schema.RETRIEVAL_CASES,
    schema.EMBEDDINGS,
)

# Maps each Spark SQL type to its Arrow type and a default value that passes validation.
_TYPES = {
    "string": (pa.string(), "x"),
    "boolean": (pa.bool_(), True),
    "int": (pa.int32(), 100),
    "bigint": (pa.int64(), 1),
    "date": (pa.date32(), NOON.date()),
    "timestamp_ntz": (pa.timestamp("us"), NOON),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal(100)),
    "decimal(14,2)": (pa.decimal128(14, 2), Decimal(0)),
    "array<float>": (pa.list_(pa.float32()), None),
}


def _default_value(field: Field) -> object:
    return field.allowed[0] if field.allowed else _TYPES[field.type][1]


def build_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with valid defaults for omitted columns. IDs default to ``x``, so foreign keys match."""
    defaults = {field.name: _default_value(field) for field in table.fields}
    assert all(row.keys() <= defaults.keys() for row in rows)
    arrow_schema = pa.schema(
        [(field.name, _TYPES[field.type][0]) for field in table.fields]
    )
    return pa.Table.from_pylist([defaults | row for row in rows], arrow_schema)


def create_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every table as Parquet, empty unless rows are given for it."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in _TABLES:
        pq.write_table(
            build_arrow_table(table, rows.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows
    return str(folder)


def valid_parent_rows() -> dict[str, list[dict]]:
    """Return one row with ID ``x`` for each parent table that a transaction or attempt references."""
    table_names = (
        "merchants",
        "customers",
        "payment_methods",
        "banks",
        "failure_codes",
        "payment_intents",
    )
    return {name: [{}] for name in table_names}


def make_transaction(transaction_id: str, status: str = "SUCCESS", **columns) -> dict:
    return {"transaction_id": transaction_id, "transaction_status": status, **columns}


def edge_case_rows() -> dict[str, list[dict]]:
    """Generate dirty data: hot keys, ties, duplicates, nulls, orphan keys, extreme amounts and boundary timestamps."""
    rng = random.Random(7)
    return _edge_case_lookups(rng) | _edge_case_facts(rng) | _edge_case_knowledge(rng)


def _edge_case_lookups(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    merchants = [
        {
            "merchant_id": f"M{n}",
            "merchant_name": pick(
                [
                    "Acme",
                    "Acme",
                    "acme",
                    "Acme ",
                    "Zoë's",
                    "\U0001d6d1 Shop",
                    "Ａ",
                    "N" * 101,
                ]
            ),
            "merchant_category": pick(["food", "travel"]),
            "merchant_city": pick([None, "", "Pune"]),
            "merchant_country": pick(
                ["India", "India", "United States", "Japan", "Atlantis"]
            ),
            "risk_tier": pick([*schema.RISK_TIERS * 3, "UNRATED"]),
        }
        for n in range(1, 14)
    ]
    return {
        "merchants": [{"merchant_id": "M0", "merchant_country": "India"}, *merchants],
        "customers": [
            {"customer_id": f"C{n}", "customer_segment": segment}
            for n, segment in enumerate([*schema.CUSTOMER_SEGMENTS * 4, None, "new"])
        ],
        "payment_methods": [
            {
                "payment_method_id": f"P{n}",
                "method_name": name,
                "method_group": group,
                "is_active": n != 2,
            }
            for n, (name, group) in enumerate(
                [("UPI", "UPI"), *[("CREDIT_CARD", "CARD")] * 2, ("WALLET", "WALLET")]
            )
        ],
        "banks": [
            {"bank_id": f"B{n}", "bank_name": f"Bank {n % 3}", "country": pick("AB")}
            for n in range(6)
        ],
        "failure_codes": [
            {
                "failure_code": f"F{n}",
                "failure_category": pick(schema.FAILURE_CATEGORIES),
                "is_retryable": n % 2 == 0,
            }
            for n in range(13)
        ],
    }


def _edge_case_facts(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice

    def random_foreign_key(
        prefix: str, parent_count: int, *extra_unmatched_keys: str | None
    ) -> str | None:
        """Return a skewed foreign key: about a third reference one hot key and about 5% match no parent row."""
        draw = rng.random()
        if draw < 0.05:
            return pick(
                [f"{prefix.lower()}0", f"{prefix}0 ", "", *extra_unmatched_keys]
            )
        return f"{prefix}{0 if draw < 0.4 else rng.randrange(parent_count)}"

    def random_timestamp() -> datetime:
        boundary_timestamps = [
            datetime(2024, 5, 31, 23, 59, 59, 999_999),
            datetime(2024, 6, 30, 23, 59, 58, 900_000),
            datetime(2024, 7, 31, 23, 59, 59),
            datetime(2024, 11, 3, 1, 30),
            datetime(2024, 12, 30),
            datetime(2025, 3, 9, 1, 59, 59),
            datetime(2025, 3, 9, 2, 30),
            datetime(2025, 5, 31, 23, 59, 59),
            NOON,
        ]
        return pick(boundary_timestamps) + timedelta(
            milliseconds=pick([0, 0, 200, 2_000])
        )

    def random_end_timestamp() -> datetime | None:
        return pick(
            [
                random_timestamp(),
                random_timestamp(),
                random_timestamp(),
                random_timestamp(),
                None,
                datetime(1969, 12, 31, 23, 59, 59, 500_000),
            ]
        )

    def random_amount() -> Decimal:
        return Decimal(
            pick(
                [
                    *["10.20", "0.25", "12.75", "1000.00"] * 5,
                    "0.00",
                    "-0.25",
                    "-77.75",
                    "9999999999.99",
                ]
            )
        )

    def random_currency() -> str:
        return pick(["INR", "INR", "INR", "USD", "USD", "inr", "U/S%", "007", "", "_"])

    intents = [
        {
            "payment_intent_id": f"I{n}",
            "merchant_id": random_foreign_key("M", 14) if n else "M0",
            "customer_id": random_foreign_key("C", 18, None) if n else "C0",
            "intent_status": pick(schema.INTENT_STATUSES),
            "created_at": random_timestamp(),
        }
        for n in range(120)
    ]
    transactions = [
        {
            "transaction_id": f"T{n}",
            "payment_intent_id": random_foreign_key("I", 120),
            "merchant_id": random_foreign_key("M", 14, "M" * 25),
            "customer_id": random_foreign_key("C", 18, None, None, None),
            "payment_method_id": random_foreign_key("P", 4),
            "bank_id": pick(
                [random_foreign_key("B", 6), random_foreign_key("B", 6), None]
            ),
            "amount": random_amount(),
            "currency": random_currency(),
            "transaction_status": pick(
                [*schema.TRANSACTION_STATUSES, *["SUCCESS", "FAILED"] * 4, "SUCCESS "]
            ),
            "transaction_timestamp": random_timestamp(),
            "completed_at": random_end_timestamp(),
        }
        for n in range(300)
    ]
    attempts = [
        {
            "attempt_id": f"A{n}",
            "transaction_id": random_foreign_key("T", 300),
            "gateway_provider": pick(["North", "north", "South"]),
            "attempt_status": pick([*schema.ATTEMPT_STATUSES * 2, "failed"]),
            "failure_code": pick(
                [random_foreign_key("F", 13), random_foreign_key("F", 13), None]
            ),
            "latency_ms": pick(
                [
                    None,
                    -5,
                    -70_000,
                    2**31 - 1,
                    65_535,
                    65_536,
                    *rng.choices(range(300), k=9),
                ]
            ),
            "attempted_at": random_timestamp(),
        }
        for n in range(400)
    ]
    attempts.append(
        {"attempt_id": "unmeasured", "gateway_provider": "Silent", "latency_ms": None}
    )
    refunds = [
        {
            "refund_id": f"R{n}",
            "transaction_id": random_foreign_key("T", 300),
            "merchant_id": random_foreign_key("M", 14),
            "refund_amount": random_amount(),
            "currency": random_currency(),
            "refund_status": pick(schema.REFUND_STATUSES),
            "refund_reason": pick([*schema.REFUND_REASONS, "FRAUD", "fraud", None]),
            "refund_timestamp": random_timestamp(),
            "processed_at": random_end_timestamp(),
            "updated_at": NOON + timedelta(microseconds=version),
        }
        for n in range(80)
        for version in range(pick([1, 1, 2, 3]))
    ]
    period_starts = [
        date(2024, 6, 1),
        date(2024, 7, 1),
        date(2024, 7, 10),
        date(2025, 3, 1),
    ]
    settlements = [
        {
            "settlement_id": f"S{n}",
            "merchant_id": random_foreign_key("M", 14),
            "settlement_period_start": (start := pick(period_starts)),
            "settlement_period_end": (
                end := start + timedelta(days=pick([29, 30, 30, 0, -40, 400]))
            ),
            "settlement_date": pick(
                [None, *(end + timedelta(days=days) for days in (-9, 2, 3, 4))]
            ),
            "settlement_status": pick(
                [*schema.SETTLEMENT_STATUSES, "SETTLED", "SETTLED", "settled"]
            ),
        }
        | {
            field.name: random_amount()
            for field in schema.SETTLEMENTS.fields
            if field.type.startswith("decimal")
        }
        for n in range(60)
    ]
    attempts += [attempts[3]] * 150 + rng.choices(attempts, k=30)
    refunds += [refunds[5]] * 40
    return {
        "payment_intents": intents,
        "payment_transactions": transactions,
        "payment_attempts": rng.sample(attempts, len(attempts)),
        "refunds": rng.sample(refunds, len(refunds)),
        "settlements": settlements,
    }


def _edge_case_knowledge(rng: random.Random) -> dict[str, list[dict]]:
    pick = rng.choice
    words = "fee Fee tax payout refund gateway ΟΔΟΣ İade größe \U0001f4b3 net, gross".split()

    def random_text(length: int) -> str:
        return (
            "".join(pick(words) + pick("   \xa0\t") for _ in range(length))[
                : length - 1
            ]
            + "."
        )

    def random_line() -> str:
        heading = (
            "#" * pick([1, 2, 2, 3, 4, 5])
            + pick([" ", " ", "\t", "　", ""])
            + pick([*words, "", " ", "\r"])
        )
        markup = pick(["---", " ---\r", "----", "```", " # indented", "\xa0", "a # b"])
        return pick(
            [
                heading,
                heading,
                markup,
                "",
                "",
                "",
                random_text(pick([40, 99, 100, 700, 1_000, 1_990, 2_500])),
            ]
        )

    texts = [
        "",
        "\n",
        "# Only a title",
        random_text(100),
        *("\n".join(random_line() for _ in range(60)) for _ in range(16)),
    ]
    texts.append(
        "\n\n\n".join(
            random_text(length) for length in (1_000, 1_000, 5, 2_100, 1_999, 1, 1)
        )
    )
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(60)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        *([value, *[1.0] * 63] for value in (None, math.nan, math.inf)),
    ]
    questions = [
        "",
        " \xa0",
        "fee",
        "  FEE\t",
        "unheard",
        *(random_text(30) for _ in range(15)),
    ]
    return {
        "knowledge_docs": [
            {
                "source": f"{pick('aZé')}{n}.md",
                "document_type": pick(["policy", "guide"]),
                "text": text,
            }
            for n, text in enumerate(texts + [texts[5]] * 7)
        ],
        "retrieval_cases": [
            {
                "case_id": n,
                "question": question,
                "expected_topic": pick([*words, "", "οδος"]),
            }
            for n, question in enumerate(questions)
        ],
        "embeddings": [
            {"vec_id": n, "embedding": vector, "label": pick([1, None])}
            for n, vector in enumerate(
                [
                    *invalid_vectors,
                    *vectors,
                    *[vectors[0]] * 30,
                    [1e-30] * 64,
                    [1e30] * 64,
                ]
            )
        ],
    }
