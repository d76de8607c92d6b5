"""DataFrame size estimates that do not trigger a Spark job."""

from pyspark.sql import DataFrame

# Tiny inputs, such as configuration tables, are broadcast even if auto-broadcast is disabled.
TINY_BYTES = 64 * 1024


def input_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each distinct table ``df`` reads; very large if unknown to Spark.

    Spark estimates a join's size by multiplying the sizes of its sides, which is not useful for a
    lookup known to be no larger than its inputs.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = map(leaves.apply, range(leaves.size()))
    tables = {
        (node.semanticHash(), int(node.computeStats().sizeInBytes()))
        for node in leaf_nodes
    }
    return [size for _, size in tables]


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of all tables ``df`` reads."""
    return sum(input_sizes(df))


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's broadcast join threshold in bytes, at least ``TINY_BYTES``."""
    return max(_sql_conf(df).autoBroadcastJoinThreshold(), TINY_BYTES)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return _sql_conf(df).numShufflePartitions()


def _sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
