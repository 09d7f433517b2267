"""Fact table copies bucketed by transaction ID, so that joins between them need no shuffle.

Bucketing alone would send all attempts of a hot transaction to a single task in every join. To avoid that skew, rows
with hot keys are stored separately in unbucketed files and joined to their few transactions with a broadcast join.
"""

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.jobs.warehouse import Warehouse
from paymart.operators.facts import ATTEMPTS, FACT_COLUMNS, REFUNDS, TRANSACTIONS
from paymart.operators.skew import HotKeys
from paymart.operators.star import CuratedStar
from paymart.session import map_concurrently, shuffle_partitions
from paymart.sources import catalog, files
from paymart.sources.staging import check_row_count, replacing

# Target rows per bucket, and therefore per join task, for the largest fact table.
BUCKET_ROWS = 4_000_000

_BUCKET_KEY = "transaction_id"
_FACT_TABLES = (TRANSACTIONS, ATTEMPTS, REFUNDS)


class BucketedStar(CuratedStar):
    """A star schema whose fact-to-fact joins read the bucketed copies written by `bucket_facts`.

    Raises `ValueError` if the copies are stale relative to the warehouse's fact files.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.database)
        self._warehouse = warehouse
        metadata = files.read_json(self.spark, f"{_folder(warehouse)}/_buckets.json")
        if metadata["copy_of"] != _edition(warehouse):
            raise ValueError(
                f"the facts of {warehouse.folder} have changed since they were bucketed"
            )
        self._hot: dict[str, list[str]] = metadata["hot"]
        bucket_clause = f"CLUSTERED BY ({_BUCKET_KEY}) SORTED BY ({_BUCKET_KEY}) INTO {metadata['buckets']} BUCKETS"
        for fact in _FACT_TABLES:
            schema_ddl = self.table(fact).schema.toNullable().toDDL()
            path = f"{_folder(warehouse)}/{fact}/ordinary"
            catalog.create_table(
                self.spark,
                _prepare_bucketed_table(warehouse, fact),
                schema_ddl,
                path,
                clauses=bucket_clause,
            )

    def with_transactions(
        self,
        fact: str,
        fact_columns: list[str],
        transaction_columns: list[str],
        how: str = "inner",
    ) -> DataFrame:
        def read_bucketed(table: str) -> DataFrame:
            return self.spark.table(
                catalog.quoted(_get_bucketed_database(self._warehouse), table)
            )

        transactions = read_bucketed(TRANSACTIONS).select(
            _BUCKET_KEY, *transaction_columns
        )
        is_hot = _build_key_filter(self._hot[fact])
        joined = (
            read_bucketed(fact)
            .select(fact_columns)
            .join(transactions.where(~is_hot), _BUCKET_KEY, how)
        )
        if not self._hot[fact]:
            return joined
        hot_rows = self.spark.read.schema(read_bucketed(fact).schema).parquet(
            f"{_folder(self._warehouse)}/{fact}/crowded"
        )
        # At most `MAX_HOT_KEYS` transactions are broadcast. Each has a match, so an inner join can replace a right join.
        hot_transactions = F.broadcast(transactions.where(is_hot))
        return joined.union(
            hot_rows.select(fact_columns).join(
                hot_transactions, _BUCKET_KEY, "inner" if how == "right" else how
            )
        )


def bucket_facts(warehouse: Warehouse, buckets: int | None = None) -> BucketedStar:
    """Copy the registered transaction, attempt and refund facts into `buckets` buckets each, one file per bucket."""
    spark = warehouse.spark
    star = warehouse.star
    fingerprint = _edition(warehouse)
    row_counts = dict(
        zip(
            _FACT_TABLES,
            map_concurrently(spark, lambda fact: star.scan(fact).count(), _FACT_TABLES),
            strict=True,
        )
    )
    default_buckets = max(
        math.ceil(max(row_counts.values()) / BUCKET_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    buckets = buckets or min(
        default_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )

    def write_bucketed(fact: str) -> list[str]:
        df = star.table(fact)
        paths = [
            f"{staging_path}/{fact}/{subdir}" for subdir in ("ordinary", "crowded")
        ]
        hot_keys = (
            sorted(HotKeys(df, _BUCKET_KEY).parts.keys() - {None})
            if fact != TRANSACTIONS
            else []
        )
        # Spark writes buckets only through the catalog. The table is external, so dropping it keeps the files.
        writer = (
            df.where(~_build_key_filter(hot_keys))
            .repartition(buckets, _BUCKET_KEY)
            .write.bucketBy(buckets, _BUCKET_KEY)
            .sortBy(_BUCKET_KEY)
        )
        writer.saveAsTable(
            _prepare_bucketed_table(warehouse, f"new_{fact}"),
            "parquet",
            path=paths[0],
            compression="snappy",
        )
        catalog.unregister_table(
            spark, _get_bucketed_database(warehouse), f"new_{fact}"
        )
        hot_rows = df.where(_build_key_filter(hot_keys)).repartition(
            shuffle_partitions(spark), FACT_COLUMNS[fact][0]
        )
        hot_rows.write.parquet(paths[1], compression="snappy")
        check_row_count(
            spark.read.schema(df.schema).parquet(*paths), row_counts[fact], fact
        )
        return hot_keys

    with replacing(spark, _folder(warehouse)) as staging_path:
        hot_keys_by_fact = dict(
            zip(
                _FACT_TABLES,
                map_concurrently(spark, write_bucketed, _FACT_TABLES),
                strict=True,
            )
        )
        files.write_json(
            spark,
            f"{staging_path}/_buckets.json",
            {"buckets": buckets, "hot": hot_keys_by_fact, "copy_of": fingerprint},
        )
    return BucketedStar(warehouse)


def _build_key_filter(keys: list[str]) -> Column:
    return F.isnotnull(_BUCKET_KEY) & F.col(_BUCKET_KEY).isin(keys)


def _folder(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/bucketed"


def _get_bucketed_database(warehouse: Warehouse) -> str:
    return f"{warehouse.database}_bucketed"


def _prepare_bucketed_table(warehouse: Warehouse, table: str) -> str:
    """Create the bucketed database if needed, unregister any existing `table`, and return its qualified name."""
    catalog.create_database(
        warehouse.spark,
        _get_bucketed_database(warehouse),
        f"{warehouse.folder}/database",
    )
    catalog.unregister_table(warehouse.spark, _get_bucketed_database(warehouse), table)
    return catalog.quoted(_get_bucketed_database(warehouse), table)


def _edition(warehouse: Warehouse) -> str:
    """Fingerprint the fact tables by hashing their file names, which change on every write."""
    file_names = sorted(
        path.rpartition("/")[2]
        for fact in _FACT_TABLES
        for path in warehouse.star.scan(fact).inputFiles()
    )
    return hashlib.sha256(" ".join(file_names).encode()).hexdigest()
