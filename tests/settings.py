"""Context managers that temporarily override Spark and job configuration in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession

from ticketloom.operators import joins, sizes


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths: enable salting, disable broadcasts and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with (
        session_settings(spark, settings),
        mock.patch.object(sizes, "TINY_BYTES", -1),
        mock.patch.object(joins, "PROFILE_FRACTION", 1.0),
    ):
        yield
