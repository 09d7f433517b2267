"""Support for documents split into pieces, so that multiple tasks can chunk one very large file in parallel.

A piece is a row of (source, piece_no, text). Every piece after the first starts with a heading line, so no section
spans pieces. A piece only needs the active headings and the section count from the preceding pieces, which are
computed with running aggregates over a small summary of each piece. An unsplit document has no piece number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions import markdown

PIECE_KEY = ["source", "piece_no"]


def has_pieces(documents: DataFrame) -> bool:
    """Return whether the DataFrame may contain documents split into pieces."""
    return "piece_no" in documents.columns


def over_preceding_pieces(agg_expr: Column) -> Column:
    """Evaluate an aggregate over the preceding pieces of the same document."""
    return agg_expr.over(
        Window.partitionBy("source")
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_inherited_headings(pieces: DataFrame) -> DataFrame:
    """Prepend each piece's inherited headings to its text, so that it can be parsed as a standalone document.

    Adds `borrowed_headings` (the number prepended) and `earlier_headings` (the number in all preceding pieces).
    """
    levels = range(1, markdown.MAX_HEADING_LEVEL + 1)
    outlines = pieces.select(
        *PIECE_KEY, markdown.extract_heading_lines(F.col("text")).alias("lines")
    )
    active_headings = (
        markdown.get_active_heading(F.col("lines"), level).alias(f"level{level}")
        for level in levels
    )
    outlines = outlines.select(
        *PIECE_KEY, F.size("lines").alias("headings"), *active_headings
    )

    inherited = (
        F.nullif(
            over_preceding_pieces(F.last(f"level{level}", ignorenulls=True)), F.lit("")
        )
        for level in levels
    )
    heading_offset = F.zeroifnull(over_preceding_pieces(F.sum("headings"))).alias(
        "earlier_headings"
    )
    contexts = outlines.select(
        *PIECE_KEY,
        F.array_compact(F.array(*inherited)).alias("in_force"),
        heading_offset,
    )
    output_columns = {
        "text": F.concat_ws("\n", "in_force", "text"),
        "borrowed_headings": F.size("in_force"),
    }
    return pieces.join(contexts, PIECE_KEY).withColumns(output_columns).drop("in_force")
