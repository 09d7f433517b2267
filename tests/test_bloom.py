import pytest

from paymart.jobs.incremental import Delivery, apply_delivery
from paymart.operators import bloom, lookups
from paymart.operators.bloom import BloomFilter
from paymart.operators.star import load_star
from paymart.sources.raw import RawZone, save
from tests.support import bag, physical_plan
from tests.test_warehouse import new_warehouse


@pytest.fixture(scope="module")
def parents(spark, tmp_path_factory):
    """Return a parent table with hashed keys, so key-range pruning cannot eliminate rows."""
    df = spark.range(200_000).selectExpr("md5(string(id)) AS key", "id")
    return save(df, str(tmp_path_factory.mktemp("parents") / "table"))


@pytest.fixture
def beyond_broadcast(harsh, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_KEYS", 0)
    return harsh


def test_join_prefilter_has_low_false_positive_rate_without_probe_side_shuffle(
    beyond_broadcast, parents
):
    filtered_df = lookups.prefilter_for_join(
        parents, parents.where("id % 5 = 0"), "key"
    )
    counts = dict(filtered_df.groupBy(filtered_df.id % 5 == 0).count().collect())
    assert counts[True] == 40_000 and counts.get(False, 0) < 0.005 * 160_000
    probe_plan, _, _ = physical_plan(filtered_df).partition("BroadcastExchange")
    assert "BroadcastHashJoin" in probe_plan and "Exchange" not in probe_plan


def test_exact_lookup_uses_bloom_prefilter_for_large_key_sets(
    beyond_broadcast, parents
):
    matched_df = lookups.having_keys(
        parents, parents.where("id < 999").select("key"), 999
    )
    assert bag(matched_df) == bag(
        parents.where("id < 999")
    ) and "bit_or" in physical_plan(matched_df)


def test_bloom_filter_respects_max_blocks(parents, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 16)
    keys_df = parents.where("id < 2000").select("key")
    capped_filter = BloomFilter.of(keys_df, 2_000)
    assert (
        capped_filter.blocks.count() == 16
        and capped_filter.admit(parents).where("id < 2000").count() == 2_000
    )
    assert BloomFilter.of(keys_df, 2_049) is None
    assert lookups.probably_having_keys(parents, keys_df, 2_049) is parents


def test_composite_keys_with_nulls_duplicates_and_mismatched_types(spark):
    keys_df = spark.range(3_000).selectExpr(
        "int(id % 100) AS number", "IF(id % 100 = 7, NULL, 'a') AS letter"
    )
    df = spark.range(100).selectExpr(
        "id AS number", "explode(array('a', 'b')) AS letter"
    )
    assert bag(BloomFilter.of(keys_df, 1_000).admit(df)) == bag(
        df.where("letter = 'a' AND number <> 7")
    )
    assert BloomFilter.of(keys_df.limit(0), 0).admit(df).isEmpty()


def test_incremental_load_with_bloom_filter_matches_full_load(
    beyond_broadcast, awkward_dir, tmp_path
):
    source = RawZone(beyond_broadcast, awkward_dir)
    warehouse = new_warehouse(beyond_broadcast, tmp_path)
    apply_delivery(warehouse, Delivery.read(source), 1)
    assert bag(warehouse.star.table("fact_attempts")) == bag(
        load_star(source.spark, awkward_dir).table("fact_attempts")
    )
