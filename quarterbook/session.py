"""SparkSession configuration for the CLI. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join when lookup partitions fit this size, avoiding a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A full run from archives to summary generates more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode settings. Batch jobs favor garbage collection throughput over short pauses.
_LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn1g",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the spark-submit master, or locally on ``local_cores`` threads."""
    conf = dict(_SETTINGS)
    if local_cores:
        conf |= _LOCAL_SETTINGS | {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    conf |= settings or {}
    return SparkSession.builder.appName("quarterbook").config(map=conf).getOrCreate()
