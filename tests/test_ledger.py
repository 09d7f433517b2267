from datetime import date, datetime
from decimal import Decimal

import pytest

from paymart.jobs.settlement import run_settlement
from paymart.operators.ledger import Tariff, settlement_net_of_deductions
from paymart.plans.star import settlement_period_transactions
from paymart.schema import PAYMENT_TRANSACTIONS, REFUNDS, SETTLEMENTS
from paymart.sources.raw import RawZone
from tests.support import bag, data_files, tuples
from tests.tables import create_table_df, make_transaction, write_tables


def to_decimals(*values: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, values))


def test_processed_refund_reduces_net_amount_but_not_fee(spark):
    payouts_df = settlement_net_of_deductions(
        create_table_df(
            spark, PAYMENT_TRANSACTIONS, [make_transaction("1", amount=Decimal(1_000))]
        ),
        create_table_df(
            spark, REFUNDS, [{"refund_status": "PROCESSED"}, {"refund_id": "open"}]
        ),
        create_table_df(spark, SETTLEMENTS, []),
    )
    assert tuples(payouts_df) == [
        (
            "x",
            date(2024, 7, 1),
            *to_decimals("1000", "100", "0", "20", "3.60", "876.40"),
        )
    ]


def test_headers_and_lines_are_rounded_independently(spark, tmp_path):
    transactions_df = create_table_df(
        spark,
        PAYMENT_TRANSACTIONS,
        [make_transaction(txn_id, amount=Decimal("10.20")) for txn_id in "abc"],
    )
    result = run_settlement(transactions_df, str(tmp_path))
    assert tuples(result.headers.select("platform_fee")) == [to_decimals("0.61")]
    assert tuples(result.lines.select("fee_amount")) == [to_decimals("0.20")] * 3


def test_fee_and_tax_rates_are_configurable(spark, tmp_path):
    transactions_df = create_table_df(
        spark, PAYMENT_TRANSACTIONS, [make_transaction("1")]
    )
    headers_df = run_settlement(
        transactions_df, str(tmp_path), Tariff(Decimal("0.01255"), Decimal("0.25"))
    ).headers
    assert tuples(
        headers_df.select("platform_fee", "tax_amount", "net_settlement_amount")
    ) == [to_decimals("1.26", "0.32", "98.42")]
    with pytest.raises(ValueError, match="shares"):
        Tariff(fee_rate=Decimal(2))


def test_settlement_is_idempotent_and_lines_reconcile_with_headers(
    spark, awkward_dir, tmp_path
):
    transactions_df = RawZone(spark, awkward_dir).read(PAYMENT_TRANSACTIONS)
    first_run_lines = bag(run_settlement(transactions_df, str(tmp_path)).lines)
    result = run_settlement(transactions_df, str(tmp_path))
    assert bag(result.lines) == first_run_lines
    line_totals_df = result.lines.groupBy("settlement_id").sum("gross_amount")
    assert bag(line_totals_df) == bag(
        result.headers.select("settlement_id", "gross_payment_amount")
    )


def test_monthly_run_filters_by_completion_time_and_preserves_other_partitions(
    spark, tmp_path
):
    overnight = {
        "transaction_timestamp": datetime(2024, 7, 31, 23, 59, 58),
        "completed_at": datetime(2024, 8, 1),
    }
    transactions_df = create_table_df(
        spark,
        PAYMENT_TRANSACTIONS,
        [make_transaction("july"), make_transaction("overnight", **overnight)],
    )
    run_settlement(transactions_df, str(tmp_path), month=date(2024, 7, 1))
    july_files = data_files(tmp_path)
    august_result = run_settlement(
        transactions_df, str(tmp_path), month=date(2024, 8, 15)
    )
    assert tuples(august_result.lines.select("transaction_id")) == [("overnight",)]
    assert july_files < data_files(tmp_path)


def test_open_ended_period_matches_all_transactions_and_inverted_period_matches_none(
    spark, tmp_path
):
    periods = {
        "open": (date(1900, 1, 1), date.max),
        "backward": (date(2024, 7, 20), date(2024, 7, 1)),
    }
    settlements = [
        {
            "settlement_id": name,
            "settlement_period_start": start,
            "settlement_period_end": end,
        }
        for name, (start, end) in periods.items()
    ]
    folder = write_tables(
        tmp_path, settlements=settlements, payment_transactions=[make_transaction("1")]
    )
    matched_df = settlement_period_transactions(spark, folder)
    assert tuples(matched_df.select("settlement_id", "transaction_id")) == [
        ("open", "1")
    ]
