"""SparkSession setup for the CLI. Library code uses the session provided by the caller."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Applied only when not already set in the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression costs about a second per micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache is too small to hold all stages of one micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from ``spark-submit``."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
