"""Spark session setup, tuned for these jobs.

The jobs give the same results in any session, whatever its time zone. These settings only affect
performance. ``spark-submit`` and ``spark-defaults.conf`` override those in ``_DEFAULT_CONF``.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs share most of their generated code, but together overflow the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are small, so a task can hold one per month and partner and avoid the sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName("ticketloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONF, **(settings or {})}).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONF.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
