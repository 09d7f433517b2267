"""Sample a corpus to a target mixture by raking token weights to multiple marginals, then sampling documents."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.corpus import deterministic_uniform
from paymart.llm.words import WORD_PATTERN
from paymart.operators.frames import union_by_name
from paymart.operators.skew import skew_join
from paymart.sources import workspace

log = logging.getLogger(__name__)

# Caps the weights of cells that cannot meet their target, which would otherwise grow without bound.
_MAX_WEIGHT = 1e12

# A target is missed if the total absolute error across its values exceeds this fraction of the token budget.
_MISSED_SHARE = 0.01


@dataclass(frozen=True)
class Temperature:
    """Target proportional to each value's token count to the power 1 / `value`. Above 1 it flattens the distribution."""

    value: float


# Either relative weights for a column's values, on any scale, or a temperature.
Target = Mapping[str | None, float] | Temperature


def word_count(text: str | Column) -> Column:
    """Count words as a tokenizer-free proxy for tokens. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("bigint")


def _build_null_safe_join_key(*columns: str) -> Column:
    """Build a composite join key that treats null as a regular value."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in columns)))


def _compute_target_tokens(
    cells: DataFrame, column: str, target: Target, budget: float
) -> DataFrame:
    """Allocate the token budget across the values of `column`."""
    if isinstance(target, Temperature):
        share = F.pow(F.sum("tokens"), 1 / target.value)
    else:
        cases = (
            F.when(F.col(column).eqNullSafe(value), float(share))
            for value, share in target.items()
        )
        share = F.coalesce(*cases, F.lit(0.0))
    shares = cells.groupBy(column).agg(share.alias("share"))
    total = shares.agg(F.sum("share")).first()[0] or 1.0
    return shares.select(
        _build_null_safe_join_key(column).alias("value"),
        (budget * F.col("share") / total).alias(f"{column}_wanted"),
    )


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_count: str | Column,
    fraction: float,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return the `tokens` and sampling `probability` for each combination of values in the `targets` columns.

    Iterative proportional fitting rescales cell weights one column at a time, so the expected sample contains
    `fraction` of all tokens, distributed according to each target. It converges when a sweep shifts at most `tolerance`
    of that budget, and raises if this takes more than `max_sweeps`. Sampling is without replacement, so probabilities
    are capped at 1. If the targets cannot all be met, the last one is fitted best and a warning lists those missed; see
    `compute_marginals` for details. Values omitted from a mapping get no tokens; those not in the corpus are ignored.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "there must be a target, and fraction must be above 0 and at most 1"
        )
    axes = {f"axis{index}": name for index, name in enumerate(targets)}
    axis_columns = [F.col(name).alias(axis) for axis, name in axes.items()]
    doc_tokens = docs.select(
        *axis_columns, F.greatest(token_count, F.lit(0)).alias("tokens")
    )
    probability = F.least("weight", F.lit(1.0))
    with workspace.scratch_tables(docs.sparkSession) as materialize:
        cell_tokens = materialize(
            doc_tokens.groupBy(*axes)
            .agg(F.sum("tokens").alias("tokens"))
            .where("tokens > 0")
        )
        budget = fraction * (cell_tokens.agg(F.sum("tokens")).first()[0] or 0)

        def join_on_axis(cells: DataFrame, axis: str, lookup: DataFrame) -> DataFrame:
            return skew_join(
                cells.withColumn("value", _build_null_safe_join_key(axis)),
                lookup,
                ["value"],
                "inner",
                "cell",
            ).drop("value")

        cells = cell_tokens.withColumns(
            {"cell": _build_null_safe_join_key(*axes), "weight": F.lit(float(fraction))}
        )
        for axis, name in axes.items():
            cells = join_on_axis(
                cells,
                axis,
                _compute_target_tokens(cell_tokens, axis, targets[name], budget),
            )
        cells = materialize(cells)
        for _ in range(max_sweeps):
            cells = cells.withColumn("before", probability)
            for axis in axes:
                factor = F.try_divide(
                    F.max(f"{axis}_wanted"), F.sum(probability * F.col("tokens"))
                )
                factors = cells.groupBy(
                    _build_null_safe_join_key(axis).alias("value")
                ).agg(F.zeroifnull(factor).alias("factor"))
                scaled_weight = F.least(
                    F.col("weight") * F.col("factor"), F.lit(_MAX_WEIGHT)
                )
                cells = materialize(
                    join_on_axis(cells, axis, factors)
                    .withColumn("weight", scaled_weight)
                    .drop("factor")
                )
            token_delta = (
                cells.agg(
                    F.sum(F.abs(probability - F.col("before")) * F.col("tokens"))
                ).first()[0]
                or 0
            )
            if token_delta <= tolerance * budget:
                break
        else:
            raise RuntimeError(f"the weights did not settle in {max_sweeps} sweeps")
        cell = F.struct(
            *(F.col(axis).alias(name) for axis, name in axes.items())
        ).alias("cell")
        target_tokens = F.struct(
            *(F.col(f"{axis}_wanted").alias(name) for axis, name in axes.items())
        ).alias("wanted")
        raked = workspace.written(
            cells.select(
                cell,
                "tokens",
                F.round(probability, 12).alias("probability"),
                target_tokens,
            )
        )
    errors = (
        compute_marginals(raked)
        .groupBy("column")
        .agg(F.sum(F.abs(F.col("expected") - F.col("wanted"))).alias("gap"))
    )
    if missed_targets := sorted(
        column for column, error in errors.collect() if error > _MISSED_SHARE * budget
    ):
        log.warning(
            "the corpus cannot meet the targets for %s", ", ".join(missed_targets)
        )
    return raked


def compute_marginals(raked: DataFrame) -> DataFrame:
    """Return the `wanted` and `expected` token counts for each target `column` and `value` in the output of `rake`."""
    marginals = (
        raked.groupBy(
            F.lit(name).alias("column"),
            F.col("cell")[name].cast("string").alias("value"),
        ).agg(
            F.max(F.col("wanted")[name]).alias("wanted"),
            F.expr("sum(tokens * probability) AS expected"),
        )
        for name in raked.schema["cell"].dataType.names
    )
    return union_by_name(marginals)


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_count: str | Column,
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Sample `docs` with the probabilities from `rake`, adding each row's `probability`.

    The random draw depends only on `seed` and the id, or the text if the id is null. Rows with the same id and cell
    are therefore kept or dropped together, though each counts toward the weights. Nulls in target columns are regular
    values. A null or negative `token_count` counts as 0, and cells with no tokens (e.g. only empty texts) are never
    sampled. An existing `probability` column is overwritten; all others are preserved. Empty input gives empty output.
    """
    rates = rake(docs, targets, token_count, fraction)
    rates = rates.select(
        _build_null_safe_join_key(*(f"cell.{name}" for name in targets)).alias("cell"),
        "probability",
    )
    fallback_keys = (
        [F.when(F.isnull("doc_id"), F.col("text"))] if "text" in docs.columns else []
    )
    draw = deterministic_uniform("doc_id", *fallback_keys, seed=seed).alias("draw")
    keyed_docs = docs.drop("probability").select(
        F.struct("*").alias("doc"),
        _build_null_safe_join_key(*targets).alias("cell"),
        draw,
    )
    return (
        skew_join(keyed_docs, rates, ["cell"], "inner", "draw")
        .where("draw < probability")
        .select("doc.*", "probability")
    )
