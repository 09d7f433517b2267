"""Brute-force, in-memory reference implementations of encoding and search."""

import hashlib
from functools import cache

import numpy as np

from paymart.plans import equivalent_sql
from tests.support import query_records, read_table_rows


def token_counts(text: str) -> np.ndarray:
    vector = np.zeros(1_024)
    for token in text.lower().split():
        vector[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 1_024] += 1
    return vector


def normalize(vectors) -> np.ndarray:
    return np.array(vectors) / np.linalg.norm(vectors, axis=-1, keepdims=True)


@cache
def chunks(folder: str) -> dict[tuple[str, int], dict]:
    return {
        (row["source"], row["chunk_no"]): row
        for row in query_records(folder, equivalent_sql()["document_chunks"])
    }


def metadata(chunk: dict) -> dict:
    return {
        name: chunk[name]
        for name in ("source", "heading_path", "heading", "document_type")
    }


def rank_all(queries: dict, candidates: dict) -> dict[object, dict]:
    """Return the cosine similarity of every candidate to each query, in descending order."""
    if not candidates:
        return {}
    matrix = normalize(list(candidates.values()))
    scores = {
        query: zip(candidates, (matrix @ normalize(vector)).round(9), strict=True)
        for query, vector in queries.items()
    }
    return {
        query: dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))
        for query, pairs in scores.items()
    }


@cache
def ranked_chunks(folder: str) -> dict[int, dict]:
    cases = [
        case
        for case in read_table_rows(folder, "retrieval_cases")
        if case["question"].split()
    ]
    chunk_vectors = {
        key: token_counts(chunk["text"]) for key, chunk in chunks(folder).items()
    }
    return rank_all(
        {case["case_id"]: token_counts(case["question"]) for case in cases},
        chunk_vectors,
    )


def load_valid_vectors(folder: str) -> dict[int, np.ndarray]:
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read_table_rows(folder, "embeddings")
    }
    return {
        key: v
        for key, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }
