import tracemalloc

import numpy as np
import pyarrow as pa

from paymart.retrieval.matrices import to_packed_column
from paymart.retrieval.scoring import Scorer
from tests.support import tuples


def test_scoring_peak_memory_stays_below_batch_size():
    vectors = np.random.default_rng(0).standard_normal((10_000, 1_024), np.float32)
    query_ids = [0, 4_321, 9_999]
    keys = np.arange(len(vectors))[::-1]
    corpus = pa.table(
        {
            "key": keys,
            "list_no": np.zeros_like(keys),
            "embedding": to_packed_column(vectors),
        }
    )
    queries = pa.table(
        {
            "query_id": query_ids,
            "lists": [[0]] * 3,
            "embedding": to_packed_column(vectors[query_ids]),
        }
    )
    tracemalloc.start()
    try:
        hits = Scorer(["key"], ["key"], 1_024, 1).best_matches(corpus, queries)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert tuples(hits) == [(query_id, keys[query_id], 1.0) for query_id in query_ids]
    assert peak_bytes < vectors.nbytes
