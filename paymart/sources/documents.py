"""Read directories of Markdown files into a DataFrame of documents.

Spark's built-in readers skip empty files and names starting with a dot or underscore, which are common in
documentation. Tasks therefore list directories and read files directly, on any file system that Arrow supports.
Large files are split into byte ranges: each task reads the sections whose headings start in its range.
"""

import math
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.functions.markdown import MAX_HEADING_LEVEL, WHITESPACE
from paymart.operators.frames import union_by_name
from paymart.session import create_local_dataframe
from paymart.sources import files, workspace

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 2**18
_BYTES_PER_TASK = 2**27

# Split size in bytes. Larger files are read in ranges of this size.
RANGE_BYTES = 2**24

# Match the newline before a heading in UTF-8 bytes. Scan buffers overlap so that no match is lost at a boundary.
_WHITESPACE_PATTERN = b"|".join(
    re.escape(space.encode()) for space in WHITESPACE if space != "\n"
)
_HEADING_START_PATTERN = re.compile(
    rb"\n#{1,%d}(?:%b)[^\n]" % (MAX_HEADING_LEVEL, _WHITESPACE_PATTERN)
)
_SCAN_BUFFER_BYTES = 2**16
_MAX_MATCH_BYTES = 16


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a file system rooted at the fully qualified directory `uri`."""
    file_system, root = fs.FileSystem.from_uri(quote(uri, safe=":/@"))
    return fs.SubTreeFileSystem(root, file_system)


def _list_files(spark: SparkSession, root_uri: str, suffix: str) -> DataFrame:
    """List the `path` and `byte_count` of files ending in `suffix`, traversing directories breadth-first."""

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(root_uri)
        for directory in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            entries = file_system.get_file_info(fs.FileSelector(directory))
            matches = [
                e
                for e in entries
                if e.type == fs.FileType.Directory
                or e.is_file
                and e.path.endswith(suffix)
            ]
            paths = pa.array([entry.path for entry in matches], pa.string())
            yield pa.record_batch(
                {
                    "path": paths,
                    "byte_count": pa.array(
                        [entry.size for entry in matches], pa.int64()
                    ),
                }
            )

    directories_df = create_local_dataframe(spark, [("",)], "path string")
    levels = []
    while directory_count := directories_df.count():
        repartitioned_df = directories_df.repartition(
            min(directory_count, spark.sparkContext.defaultParallelism), "path"
        )
        levels.append(
            workspace.written(
                repartitioned_df.mapInArrow(
                    list_directories, "path string, byte_count bigint"
                )
            )
        )
        directories_df = levels[-1].where("byte_count IS NULL").select("path")
    return union_by_name(levels).where("byte_count IS NOT NULL")


def _find_next_heading(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the byte offset of the first heading that starts in [start, end), or `end` if there is none."""
    for offset in range(start - 1, end, _SCAN_BUFFER_BYTES):
        if match := _HEADING_START_PATTERN.search(
            file.read_at(_SCAN_BUFFER_BYTES + _MAX_MATCH_BYTES, offset)
        ):
            return min(offset + match.start() + 1, end)
    return end


def _read_piece(file: pa.NativeFile, file_size: int, start: int, end: int) -> bytes:
    """Read the sections whose headings start in [start, end). The first split also includes any preamble."""
    offset = _find_next_heading(file, start, end) if start else 0
    if offset == end:
        return b""
    return file.read_at(
        (_find_next_heading(file, end, file_size) if end < file_size else file_size)
        - offset,
        offset,
    )


def read_files(
    spark: SparkSession,
    folder: str,
    suffix: str = ".md",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Recursively read files ending in `suffix` under `folder`, returning one (source, byte_count, text) row each.

    `source` is the path relative to `folder`. `text` is the full content, including line endings and any byte order
    mark, or null if it is not valid UTF-8. If any file exceeds `range_bytes`, a `piece_no` column is added and each
    such file gets one row per split. Splits are aligned to headings and concatenate to the original text.
    """
    root_uri = files.qualify_path(spark, folder)

    def read_text(
        file_system: fs.FileSystem, source: str, byte_count: int, piece_no: int | None
    ) -> str | None:
        start = (piece_no or 0) * range_bytes
        with file_system.open_input_file(source) as file:
            try:
                return _read_piece(
                    file, byte_count, start, min(start + range_bytes, byte_count)
                ).decode()
            except UnicodeDecodeError:
                return None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_folder(root_uri)
        for batch in batches:
            texts = [read_text(file_system, **row) for row in batch.to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    files_df = _list_files(spark, root_uri, suffix).withColumnRenamed("path", "source")
    cost_bytes, max_file_bytes = files_df.agg(
        F.sum(F.col("byte_count") + _FILE_OPEN_COST_BYTES), F.max("byte_count")
    ).first()
    split_ids_expr = f"IF(byte_count > {range_bytes}, sequence(0, (byte_count - 1) DIV {range_bytes}), NULL)"
    splits_df = files_df.selectExpr("*", f"explode_outer({split_ids_expr}) AS piece_no")
    min_tasks = min(
        math.ceil((max_file_bytes or 1) / range_bytes),
        spark.sparkContext.defaultParallelism,
    )
    repartitioned_df = splits_df.repartition(
        max(math.ceil((cost_bytes or 1) / _BYTES_PER_TASK), min_tasks),
        "source",
        "piece_no",
    )
    texts_df = repartitioned_df.mapInArrow(
        read_batches, "source string, byte_count bigint, piece_no bigint, text string"
    )
    return (
        texts_df if (max_file_bytes or 0) > range_bytes else texts_df.drop("piece_no")
    )


def with_document_type(
    documents: DataFrame,
    types: DataFrame | Mapping[str, str] | None,
    default_type: str | None,
) -> DataFrame:
    """Add `document_type` by looking up each source in `types`, a mapping or (source, document_type) DataFrame."""
    if not isinstance(types, DataFrame):
        types = create_local_dataframe(
            documents.sparkSession,
            (types or {}).items(),
            "source string, document_type string",
        )
    lookup_df = types.groupBy("source").agg(
        F.min("document_type").alias("document_type")
    )
    joined_df = documents.join(lookup_df, "source", "left")
    return joined_df.withColumn(
        "document_type", F.coalesce("document_type", F.lit(default_type))
    )


def read_documents(
    spark: SparkSession,
    folder: str,
    types: DataFrame | Mapping[str, str] | None = None,
    default_type: str = "document",
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one (source, document_type, text) row per Markdown file or split. Invalid UTF-8 fails the job."""
    text = F.coalesce(
        "text", F.raise_error(F.concat("source", F.lit(" is not valid UTF-8")))
    )
    documents = with_document_type(
        read_files(spark, folder, range_bytes=range_bytes), types, default_type
    )
    return documents.select(
        "source",
        "document_type",
        text.alias("text"),
        *{"piece_no"} & set(documents.columns),
    )
