"""Read input tables, and normalize and deduplicate documents for corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from shelfcast.operators.partitioning import repartition_if_few_files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Every task holds a few copies of a batch off-heap, where Spark does not account for them.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table in ``data_dir``, repartitioning if needed to use all cores."""
    return repartition_if_few_files(read_table(spark, data_dir, "documents"))


def texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_columns``, dropping rows with a null id.

    Also sets the session's Arrow batch size to a value suited to text, unless it is already configured.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Keep the greatest row for each id, comparing column by column.

    Rows with a null id are dropped. The id column is checked first, so full rows are shuffled only if there
    are duplicates.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(id_column)
        .agg(F.max(struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def count_partitions(total: int | None, partition_size: int) -> int:
    """Return how many partitions of at most ``partition_size`` items are needed for ``total`` items (at least 1)."""
    return max(1, -(-(total or 0) // partition_size))
