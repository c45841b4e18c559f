"""SparkSession setup for running jobs from the command line or a script."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from signalwatch.workspace import is_local

# DataFrame debugging captures the Python call site of every expression, which slows plan building.
# Jobs with many stages also generate more classes than the default codegen cache holds.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session configured by ``spark-submit``, defaulting to local mode.

    Jobs also run in any other session. On a cluster they require ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName("signalwatch")
    spark = builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
    if is_local(spark):
        _tune_for_local_mode(spark)
    return spark


def _tune_for_local_mode(spark: SparkSession) -> None:
    """Use one shuffle partition per core and split small files, unless already configured."""
    local_defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "1m",
    }
    for key, value in local_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
