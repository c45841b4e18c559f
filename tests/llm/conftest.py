"""Fixtures for building small test corpora."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "document key node root line lines kept size row others fingerprint score predicted spans "
    "words length offset host shard content owner n_lines text_hash"
).split()


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory for (id, text, ...) DataFrames, with extra columns to test name clashes."""

    def create_df(
        rows: Iterable[tuple], columns: tuple[str, ...] = ("doc_id", "text")
    ) -> DataFrame:
        schema = pa.schema(
            {columns[0]: pa.int64()} | dict.fromkeys(columns[1:], pa.string())
        )
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], schema
        )
        extra_columns = dict.fromkeys([*CLASHING_NAMES, "dotted.name"], lit("extra"))
        return spark.createDataFrame(table).withColumns(extra_columns)

    return create_df
