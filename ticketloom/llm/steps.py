"""Materialize intermediate results so that executor loss only recomputes the current step."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ticketloom.sources.scratch import written

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, extra_conf: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its shuffle files.

    The shuffle files are never read again, but by default they stay on executor disks until the
    next garbage collection, and an operator shuffles the corpus several times across its steps.
    ``extra_conf`` overrides the session configuration for this step only.
    """
    conf = df.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_CONF: "true", **(extra_conf or {})}
    original_conf = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        return written(df)
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
