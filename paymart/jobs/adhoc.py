"""Ad-hoc SQL over the star schema."""

import re
from typing import Literal

from pyspark.sql import DataFrame

from paymart.operators.star import STAR_TABLES, Star
from paymart.session import SPARK_ERRORS, summarize_error

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "csv": {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}


class StatementError(Exception):
    """Raised when a SQL statement fails. The message describes the cause."""


def run_sql(star: Star, statement: str) -> DataFrame:
    """Run a Spark SQL statement that references star schema tables by their unqualified names.

    The tables are registered as temp views only during analysis. Existing views with the same names are restored.
    """
    spark = star.spark
    referenced_tables = [
        table
        for table in STAR_TABLES
        if re.search(rf"\b{table}\b", statement, re.IGNORECASE)
    ]
    existing_tables = [
        table for table in referenced_tables if spark.catalog.tableExists(table)
    ]
    saved_views = {
        table: spark.table(table)
        for table in existing_tables
        if spark.catalog.getTable(table).isTemporary
    }
    try:
        for table in referenced_tables:
            star.table(table).createOrReplaceTempView(table)
        return spark.sql(statement)
    except SPARK_ERRORS as error:
        raise StatementError(summarize_error(error)) from error
    finally:
        for table in referenced_tables:
            spark.catalog.dropTempView(table)
        for table, view_df in saved_views.items():
            view_df.createTempView(table)


def export_sql(
    star: Star,
    statement: str,
    output_dir: str,
    file_format: Literal["parquet", "csv"] = "parquet",
) -> DataFrame:
    """Write the full query result to the ``answer`` table in `output_dir` and read it back as a DataFrame."""
    result_df = run_sql(star, statement)
    path = f"{output_dir}/answer"
    options = _FORMAT_OPTIONS[file_format]
    try:
        result_df.write.save(path, file_format, mode="overwrite", **options)
    except SPARK_ERRORS as error:
        raise StatementError(summarize_error(error)) from error
    return star.spark.read.load(path, file_format, result_df.schema, **options)
