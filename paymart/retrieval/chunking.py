"""Split documents into sections and chunks. A document is one (source, document_type, text) row or several `pieces`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions import markdown
from paymart.operators.frames import with_totals
from paymart.retrieval.pieces import (
    PIECE_KEY,
    has_pieces,
    over_preceding_pieces,
    with_inherited_headings,
)
from paymart.sources.workspace import written

MIN_CHARS = 100
MAX_CHARS = 2_000


def markdown_sections(documents: DataFrame) -> DataFrame:
    """Return one row per heading with its path and body, numbered from 1. Any preamble is section 0."""
    exploded = F.posexplode(markdown.split_sections(F.col("text"))).alias(
        "section_no", "section"
    )
    sections = _whole_documents(documents).select("source", "document_type", exploded)
    if has_pieces(documents):
        piece_sections = _document_pieces(documents).select("*", exploded)
        non_inherited_sections = piece_sections.where(
            "section_no > borrowed_headings OR piece_no = 0"
        )
        section_no = "int(section_no - borrowed_headings + earlier_headings)"
        sections = sections.union(
            non_inherited_sections.selectExpr(
                "source", "document_type", section_no, "section"
            )
        )
    return sections.where("section_no > 0 OR section.body <> ''").select(
        "source", "section_no", "document_type", "section.*"
    )


def document_chunks(
    documents: DataFrame, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS
) -> DataFrame:
    """Return one row per chunk, numbered from 1 within each document.

    A chunk is a section prefixed with its heading path, so it keeps its context when retrieved on its own.
    Sections under `min_chars` are dropped, and those over `max_chars` are split at paragraph boundaries.
    """
    exploded = F.posexplode(markdown.chunks(F.col("text"), min_chars, max_chars)).alias(
        "position", "chunk"
    )
    chunks = _whole_documents(documents).select("source", "document_type", exploded)
    if has_pieces(documents):
        piece_chunks = written(
            _document_pieces(documents).select(*PIECE_KEY, "document_type", exploded)
        )
        offsets = (
            piece_chunks.groupBy(PIECE_KEY)
            .count()
            .withColumn("start", F.zeroifnull(over_preceding_pieces(F.sum("count"))))
        )
        renumbered = piece_chunks.join(offsets, PIECE_KEY).selectExpr(
            "source", "document_type", "int(start + position)", "chunk"
        )
        chunks = chunks.union(renumbered)
    return chunks.selectExpr(
        "source", "position + 1 AS chunk_no", "document_type", "chunk.*"
    )


def chunk_stats(
    documents: DataFrame, min_chars: int = MIN_CHARS, max_chars: int = MAX_CHARS
) -> DataFrame:
    """Return the chunk count and maximum chunk length per unsplit document, along with the total chunk count."""
    lengths = F.transform(
        markdown.chunks(F.col("text"), min_chars, max_chars),
        lambda chunk: F.length(chunk["text"]),
    )
    chunk_lengths = documents.select(
        "source", "document_type", lengths.alias("lengths")
    )
    stats = chunk_lengths.selectExpr(
        "source",
        "document_type",
        "bigint(size(lengths)) AS chunk_count",
        "array_max(lengths) AS max_chars",
    )
    return with_totals(stats, total_chunks=F.sum("chunk_count"))


def _whole_documents(documents: DataFrame) -> DataFrame:
    return documents.where("piece_no IS NULL") if has_pieces(documents) else documents


def _document_pieces(documents: DataFrame) -> DataFrame:
    return with_inherited_headings(documents.where("piece_no IS NOT NULL"))
