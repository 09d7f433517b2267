"""Bank reliability estimates, adjusted for payment method mix.

Success probability is modeled as a method factor times a bank factor. The factors are estimated by
iterative proportional fitting (Deming and Stephan, 1940): each dimension is rescaled in turn so that its
expected successes match the observed marginals, until convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.skew import fits_broadcast
from paymart.sources import workspace

_FACTOR_COLUMNS = {"payment_method_id": "method_factor", "bank_id": "bank_factor"}
_EXPECTED_SUCCESSES_SQL = "total_transactions * method_factor * bank_factor"

# The fit has converged when expected and observed successes are within either tolerance.
_RELATIVE_TOLERANCE = 0.00005
_ABSOLUTE_TOLERANCE = 0.025
_MAX_ITERATIONS = 10_000
_ITERATIONS_PER_ACTION = 4


def fit_bank_reliability(transactions: DataFrame) -> DataFrame:
    """Return one row per payment method and bank with its counts, fitted factors and expected successes.

    Only successful or failed transactions with a bank are included. Bank factors are normalized to a mean of 1
    over these transactions, so 0.9 means a bank performs 10% worse than its payment method mix predicts.
    """
    completed = transactions.where(
        "transaction_status IN ('SUCCESS', 'FAILED') AND bank_id IS NOT NULL"
    )
    counts = completed.groupBy(*_FACTOR_COLUMNS).agg(
        F.count("*").alias("total_transactions"),
        F.expr("count_if(transaction_status = 'SUCCESS') AS successful"),
    )
    fitted = _fit_factors(
        counts.withColumns({factor: F.lit(1.0) for factor in _FACTOR_COLUMNS.values()})
    )

    mean_bank_factor = fitted.selectExpr(
        "sum(total_transactions * bank_factor) / sum(total_transactions)"
    ).first()[0]
    normalized = fitted.withColumns(
        {
            "method_factor": F.col("method_factor") * (mean_bank_factor or 1.0),
            "bank_factor": F.col("bank_factor") / (mean_bank_factor or 1.0),
        }
    )
    return normalized.withColumn("expected_successes", F.expr(_EXPECTED_SUCCESSES_SQL))


def _fit_factors(cells: DataFrame) -> DataFrame:
    """Rescale the method and bank factors until they converge.

    Each window partition has only one row per bank or method, so several iterations share one query plan.
    Small inputs are coalesced to one partition to avoid shuffles.
    """

    def marginal_exprs(dimension: str) -> list[str]:
        return [
            f"sum({successes}) OVER (PARTITION BY {dimension})"
            for successes in ("successful", _EXPECTED_SUCCESSES_SQL)
        ]

    # Each iteration fits the bank marginals last, so only the method marginals need a convergence check.
    exceeds_tolerance_sql = f"abs({{1}} - {{0}}) > greatest({{0}} * {_RELATIVE_TOLERANCE}, {_ABSOLUTE_TOLERANCE})"
    exceeds_tolerance = F.expr(
        exceeds_tolerance_sql.format(*marginal_exprs("payment_method_id"))
    )
    with workspace.scratch_tables(cells.sparkSession) as materialize:
        cells = materialize(cells)
        for _ in range(0, _MAX_ITERATIONS, _ITERATIONS_PER_ACTION):
            cells = cells.coalesce(1) if fits_broadcast(cells) else cells
            for dimension, factor in (
                list(_FACTOR_COLUMNS.items()) * _ITERATIONS_PER_ACTION
            ):
                rescaled = f"{factor} * coalesce(try_divide({', '.join(marginal_exprs(dimension))}), 1)"
                cells = cells.withColumn(factor, F.expr(rescaled))
            cells = materialize(cells.withColumn("is_off", exceeds_tolerance))
            if cells.where("is_off").isEmpty():
                return workspace.written(cells.drop("is_off"))
    raise RuntimeError(f"the factors did not settle in {_MAX_ITERATIONS} passes")
