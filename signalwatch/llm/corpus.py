"""Corpus table readers and helpers shared by all operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from signalwatch.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has ``DOCUMENT_COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, plus 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def document_key() -> Column:
    """Return a join key that identifies a document even if its id is null or not unique."""
    return struct("doc_id", xxhash64(whole_text()).alias("text_hash"))


def lookup_rows_by_key(
    documents: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one unmodified row matching ``key`` for each value in the single-column ``keys_df``.

    The key is cast to the lookup column's type first, because a cast in the join condition would
    shuffle the texts again.
    """
    (key_field,) = keys_df.schema
    keyed_df = documents.select(
        key.cast(key_field.dataType).alias(key_field.name), struct("*").alias("row")
    )
    return (
        keyed_df.dropDuplicates([key_field.name])
        .join(keys_df, key_field.name)
        .select("row.*")
    )


def values_of(batch: pa.Array | pa.ChunkedArray) -> Iterator:
    """Convert Arrow values to Python lazily, so a batch of texts is never held in memory twice."""
    return (value.as_py() for value in batch)


def apply_arrow_udf(
    func: Callable, return_type_ddl: str, *cols: Column | str
) -> Column:
    """Apply a row-wise Python function to the given columns as an Arrow UDF."""
    return_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*batches: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(values_of, batches))), arrow_type)

    return arrow_udf(apply, return_type)(*cols)
