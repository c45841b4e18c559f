"""Ingest CSV exports into typed tables and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from signalwatch.functions.times import parse_time
from signalwatch.sources.csv_files import (
    METRIC_COLUMNS,
    VISIT_COLUMNS,
    CsvColumn,
    parse_records,
    read_file_table,
)
from signalwatch.sources.stored import StoredTable
from signalwatch.tuning import cached
from signalwatch.workspace import resolve_output_folder


class CsvIngest:
    """Loads each file once, writing valid records to ``accepted`` and others to ``quarantine``."""

    name: str
    sender: str
    columns: tuple[CsvColumn, ...]
    value_schema: str

    def __init__(self, spark: SparkSession, output: str):
        lineage_schema = f"file_id bigint, record_no bigint, {self.sender} bigint"
        self.accepted = StoredTable(
            spark,
            f"{output}/{self.name}_records",
            f"{lineage_schema}, {self.value_schema}",
        )
        self.quarantine = StoredTable(
            spark,
            f"{output}/{self.name}_quarantine",
            f"{lineage_schema}, record_text string, reject_reason string",
        )

    def parse(self, file_parts: DataFrame) -> DataFrame:
        """Parse the files into typed records, setting ``reject_reason`` on invalid ones."""
        return parse_records(file_parts, self.columns)

    def load(self, file_parts: DataFrame) -> None:
        """Load the ``split_files`` output, skipping any ``file_id`` that is already loaded.

        The quarantine is committed first, so a file with accepted records is fully loaded. A file
        interrupted between the commits is parsed again without duplicating its quarantined records.
        """
        is_rejected = isnotnull("reject_reason")
        parsed = self.parse(_exclude_loaded_files(file_parts, self.accepted)).drop(
            "file_name"
        )
        with cached(
            parsed.withColumn("record_text", when(is_rejected, col("record_text")))
        ) as records:
            self.quarantine.commit(
                _exclude_loaded_files(records.where(is_rejected), self.quarantine)
            )
            self.accepted.commit(records.where(~is_rejected))

    def outcomes(self) -> DataFrame:
        """Return every loaded record with either its parsed values or its reject reason."""
        rejected = self.quarantine.read().drop("record_text")
        return self.accepted.read().unionByName(rejected, allowMissingColumns=True)


class MetricIngest(CsvIngest):
    """Ingests service metric exports."""

    name = "metric"
    sender = "service_id"
    columns = METRIC_COLUMNS
    value_schema = "requests bigint, errors bigint, total_latency_ms bigint"


class VisitIngest(CsvIngest):
    """Ingests visit exports. An unparseable date becomes null and does not reject the record."""

    name = "visit"
    sender = "hospital_id"
    columns = VISIT_COLUMNS
    value_schema = """
        visit_datetime timestamp_ntz, patient_outcome string, total_wait_time_min bigint,
        patient_satisfaction bigint, nurse_to_patient_ratio bigint, visit_note string
    """

    def parse(self, file_parts: DataFrame) -> DataFrame:
        return (
            super()
            .parse(file_parts)
            .withColumn("visit_datetime", parse_time("visit_date"))
        )


def _exclude_loaded_files(df: DataFrame, table: StoredTable) -> DataFrame:
    return df.join(table.read().select("file_id").distinct(), "file_id", "left_anti")


def metric_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new metric exports and return all accepted and rejected records."""
    ingest = MetricIngest(spark, resolve_output_folder(spark, output))
    ingest.load(read_file_table(spark, data_dir, "metric_files"))
    return ingest.outcomes()


def visit_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load new visit exports and return all accepted and rejected records."""
    ingest = VisitIngest(spark, resolve_output_folder(spark, output))
    ingest.load(read_file_table(spark, data_dir, "visit_files"))
    return ingest.outcomes()
