"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paymart.operators.lookups import having_keys, prefilter_for_join, exclude_keys
from paymart.operators.percentiles import exact_percentiles
from paymart.operators.sequences import with_preceding_count, with_previous_row
from paymart.operators.skew import HotKeys, skew_join
from paymart.session import create_local_dataframe
from paymart.sources.raw import save
from tests.support import bag, physical_plan, session_settings, tuples


@pytest.fixture
def facts(harsh):
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 5 = 0 THEN NULL ELSE string(id DIV 2) END"
    )
    return harsh.range(3_000).select("id", key.alias("key"))


@pytest.fixture
def lookup(harsh):
    keys = ["hot", "hot", None, "unused", *map(str, range(0, 1_500, 2))]
    return create_local_dataframe(
        harsh, [(key, n) for n, key in enumerate(keys)], "key string, value int"
    )


def test_hot_keys_include_null(facts):
    assert set(HotKeys(facts, "key").parts) == {"hot", None}


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(facts, lookup, how):
    salted_df = skew_join(facts, lookup, ["key"], how, "id")
    assert "_salt" in physical_plan(salted_df)
    assert bag(salted_df) == bag(facts.join(lookup, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(harsh, facts, lookup):
    with session_settings(harsh, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(facts, lookup, ["key"], "left", "id")
        partition_sizes = [
            count
            for _, count in tuples(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = physical_plan(
        skew_join(spark.range(10**9), spark.range(5), ["id"], "left", "id")
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_keys_are_broadcast_only_within_size_threshold(facts, lookup):
    keys_df = lookup.select("key")
    assert "Broadcast" in physical_plan(having_keys(facts, keys_df, at_most=800))
    assert "Broadcast" not in physical_plan(having_keys(facts, keys_df, at_most=10**9))
    assert bag(having_keys(facts, keys_df, 10**9)) + bag(
        exclude_keys(facts, keys_df, 800)
    ) == bag(facts)


@pytest.mark.parametrize("recent", [0, 20, 300])
def test_prefilter_keeps_batch_keys_and_pushes_down_predicate(harsh, tmp_path, recent):
    table_df = save(
        harsh.range(1_000).selectExpr("format_string('T%04d', id) AS key"),
        str(tmp_path / "table"),
    )
    batch_df = table_df.where(f"key = 'T0001' OR key > 'T{999 - recent:04d}'")
    filtered_df = prefilter_for_join(table_df, batch_df.union(batch_df), "key")
    assert bag(filtered_df) == bag(batch_df)
    assert re.search(
        r"PushedFilters: [^\n]*T0001",
        physical_plan(filtered_df).partition("BroadcastExchange")[0],
    )


@pytest.mark.parametrize("microseconds", ["0", "id % 7", "-id"])
def test_previous_row_and_preceding_count_match_window_functions_regardless_of_ties(
    facts, microseconds
):
    timestamp_expr = f"TIMESTAMP_NTZ '2025-03-09 02:30:00' + make_dt_interval(0, 0, 0, ({microseconds}) * 0.000001) AS moment"
    df = facts.selectExpr(
        "key", timestamp_expr, "id", "IF(id % 4 = 0, NULL, id) AS carried"
    )
    window = Window.partitionBy("key").orderBy("moment", "id")
    lagged_df = with_previous_row(
        df, "key", ["moment", "id"], ["carried"], probe=df.union(df)
    )
    counts_df = with_preceding_count(df, "key", ["moment", "id"])
    assert "_slice" in physical_plan(lagged_df)
    assert "_slice" in physical_plan(counts_df)
    assert set(lagged_df.collect()) == set(
        df.select("*", F.lag(F.struct("carried")).over(window)).collect()
    )
    assert bag(counts_df) == bag(df.select("*", F.row_number().over(window) - 1))


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.randrange(-(2**31), 2**31) for _ in range(500)],
        "ties": [7] * 90 + [8] * 10,
        "one": [-3],
        "dense": [rng.randrange(65_000, 66_000) for _ in range(333)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in (*values, None)
    ]
    percentiles = {f"p{p}": p for p in (1, 50, 90, 91, 100)}
    result_df = exact_percentiles(
        create_local_dataframe(spark, rows, "g string, v int"), ["g"], "v", percentiles
    )
    assert set(tuples(result_df)) == {
        (
            group,
            len(values),
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for group, values in groups.items()
    }
