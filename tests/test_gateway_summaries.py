import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

from paymart.jobs.gateway_summaries import GatewaySummaries
from paymart.schema import PAYMENT_ATTEMPTS, PAYMENT_TRANSACTIONS
from paymart.sources.raw import RawZone
from tests.support import data_files, query_records, tuples

_ATTEMPTS_SQL = """
SELECT gateway_provider, attempted_at::DATE AS day, attempt_status, latency_ms, customer_id
FROM (SELECT DISTINCT * FROM payment_attempts) LEFT JOIN payment_transactions USING (transaction_id)
"""


def rounded(value: Fraction) -> int:
    return int(value + Fraction(1 if value > 0 else -1, 2))


def assert_metrics(metrics: tuple, attempts: list[dict]) -> None:
    """Assert exact counts, rates and means, percentile ranks within 0.5 points, and distinct customers within 5% or 2."""
    total, success_rate, mean_latency, *percentiles, approx_customers = metrics
    latencies = sorted(
        row["latency_ms"] for row in attempts if row["latency_ms"] is not None
    )
    successes = sum(row["attempt_status"] == "SUCCESS" for row in attempts)
    assert (total, success_rate) == (
        len(attempts),
        rounded(Fraction(10_000 * successes, total)) / 100,
    )
    assert mean_latency == (
        rounded(Fraction(sum(latencies), len(latencies))) if latencies else None
    )
    for value, rank in zip(percentiles, (500, 950, 990), strict=True):
        low, high = (
            math.ceil(Fraction(len(latencies) * (rank + offset), 1_000)) - 1
            for offset in (-5, 5)
        )
        assert (
            latencies[low] <= value <= latencies[high] if latencies else value is None
        )
    exact_customers = len({row["customer_id"] for row in attempts} - {None})
    assert abs(approx_customers - exact_customers) <= (
        max(2, 0.05 * exact_customers) if exact_customers else 0
    )


def assert_rolling_metrics(
    rows: list[tuple], data_dir: str, windows: tuple[int, ...]
) -> None:
    daily_attempts = defaultdict(list)
    for attempt in query_records(data_dir, _ATTEMPTS_SQL):
        daily_attempts[attempt["gateway_provider"], attempt["day"]].append(attempt)
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, window) for key in daily_attempts for window in windows
    )
    for gateway, end, window, *metrics in rows:
        assert_metrics(
            metrics,
            [
                row
                for lag in range(window)
                for row in daily_attempts[gateway, end - timedelta(lag)]
            ],
        )


def test_batches_with_overlapping_days_merge_and_replay_is_idempotent(
    setting, tmp_path
):
    spark, data_dir = setting
    attempts, transactions = map(
        RawZone(spark, data_dir).read, (PAYMENT_ATTEMPTS, PAYMENT_TRANSACTIONS)
    )
    summaries = GatewaySummaries(spark, str(tmp_path))
    for batch_id in (0, 1):
        summaries.add(
            attempts.where(f"crc32(attempt_id) % 2 = {batch_id}"),
            transactions,
            batch_id,
        )
    files_before = data_files(tmp_path)
    assert (
        summaries.add(attempts.where("crc32(attempt_id) % 2 = 0"), transactions, 0) == 0
    )
    assert data_files(tmp_path) == files_before
    rolling_df = summaries.rolling((1, 45))
    assert all(str(tmp_path) in file for file in rolling_df.inputFiles())
    assert_rolling_metrics(tuples(rolling_df), data_dir, (1, 45))


def test_merged_sketches_stay_within_error_bounds_and_new_day_rewrites_only_its_month(
    spark, tmp_path
):
    synthetic_df = spark.range(240_000).selectExpr(
        *(
            "string(id) AS attempt_id",
            "string(id) AS transaction_id",
            "string(id % 90001) AS customer_id",
        ),
        *(
            "'busy' AS gateway_provider",
            "IF(id % 3 = 0, 'FAILED', 'SUCCESS') AS attempt_status",
        ),
        "int(pow(pmod(xxhash64(id), 100000), 1.5) + id % 60 * 9999) AS latency_ms",
        "TIMESTAMP_NTZ '2024-06-01 12:00:00' + make_dt_interval(int(id % 60)) AS attempted_at",
    )
    attempts = synthetic_df.drop("customer_id")
    summaries = GatewaySummaries(spark, str(tmp_path))
    assert (
        summaries.add(
            attempts.where("date(attempted_at) < '2024-07-30'"), synthetic_df, 1
        )
        == 59
    )
    june_files = data_files(tmp_path / "month=202406")
    assert (
        summaries.add(
            attempts.where("date(attempted_at) = '2024-07-30'"), synthetic_df, 2
        )
        == 1
    )
    assert data_files(tmp_path / "month=202406") == june_files

    rows = synthetic_df.toArrow().to_pylist()
    july_start = date(2024, 7, 1)
    date_ranges = [
        (date(2020, 1, 1), date(2030, 1, 1)),
        (date(2024, 6, 30), july_start),
        (july_start, date(2024, 6, 1)),
    ]
    results = sorted(tuples(summaries.over(date_ranges)))
    assert [result[1:3] for result in results] == date_ranges[:2]
    for _, start, end, *metrics in results:
        assert_metrics(
            metrics, [row for row in rows if start <= row["attempted_at"].date() <= end]
        )
