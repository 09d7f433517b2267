"""A vector collection that ingests incremental batches and maintains its nearest neighbours at a target recall."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.retrieval.index import TARGET_RECALL, VectorIndex
from paymart.retrieval.neighbours import build_neighbour_graph
from paymart.retrieval.search import TOP_K
from paymart.session import create_local_dataframe
from paymart.sources import files
from paymart.sources.raw import save

_REPORT_COLUMN_TYPES = {
    "delivery_no": "int",
    "vectors_added": "bigint",
    "vectors_stored": "bigint",
    "lists": "int",
    "estimated_recall": "double",
    "sampled_queries": "int",
    "pairs_per_query": "double",
    "refinements": "int",
}


@dataclass(frozen=True)
class VectorCollection:
    """A directory holding the vector ``index``, plus per-batch neighbours (``answers``) and metrics (``reports``)."""

    spark: SparkSession
    folder: str
    dimension: int
    key: str = "vec_id"

    @property
    def index(self) -> VectorIndex:
        """The current vector index."""
        return VectorIndex(self.spark, f"{self.folder}/index")

    def deliver(
        self,
        df: DataFrame,
        batch_id: int,
        k: int = TOP_K,
        recall: float = TARGET_RECALL,
    ) -> DataFrame:
        """Insert valid vectors with new keys, then save and return the `k` nearest neighbours of every stored vector.

        Idempotent: replaying a batch inserts nothing and returns the results saved by the first run.
        """
        index_path = f"{self.folder}/index"
        report_path = f"{self.folder}/reports/{batch_id}.json"
        if not VectorIndex.exists(self.spark, index_path):
            VectorIndex.create(df, index_path, [self.key], self.dimension)
        index = self.index
        if (num_added := index.add(df)) or not files.exists(self.spark, report_path):
            graph = build_neighbour_graph(index, k, recall)
            save(graph.hits, f"{self.folder}/answers/{batch_id}")
            index_stats = {
                "vectors_added": num_added,
                "vectors_stored": len(index),
                "lists": len(index.centres),
            }
            metrics = {"delivery_no": batch_id} | index_stats | graph._asdict()
            files.write_json(
                self.spark,
                report_path,
                {name: metrics[name] for name in _REPORT_COLUMN_TYPES},
            )
        return self.answers(batch_id)

    def answers(self, batch_id: int) -> DataFrame:
        """Read the nearest-neighbour results saved after the given batch."""
        neighbours = self.spark.read.parquet(f"{self.folder}/answers/{batch_id}")
        return neighbours.select(F.lit(batch_id).alias("delivery_no"), "*")

    def reports(self) -> DataFrame:
        """Return per-batch metrics, including vectors added and stored, estimated recall and comparisons per query."""
        records = [
            files.read_json(self.spark, path)
            for path in files.glob(self.spark, f"{self.folder}/reports/*.json")
        ]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _REPORT_COLUMN_TYPES.items()
        )
        return create_local_dataframe(
            self.spark,
            sorted(
                [record[name] for name in _REPORT_COLUMN_TYPES] for record in records
            ),
            schema,
        )
