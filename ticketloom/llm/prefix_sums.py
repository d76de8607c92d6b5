"""Distributed per-group prefix sums in hash order, for groups of any size.

The sort key is a uniform hash, so its leading bits split each group into evenly sized ranges
without sampling. The range totals are accumulated first. Each range is then sorted independently
and offset by the total of the preceding ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns
from ticketloom.llm.steps import stored
from ticketloom.operators.sizes import shuffle_partitions

# Several ranges per partition prevent skew, even if one group contains every row.
_RANGES_PER_PARTITION = 8


class PrefixSums:
    """Running totals of the SQL expression ``amount`` per ``group``, ordered by a 64-bit ``key``.

    The input is scanned twice: once for the range totals and once by ``apply``.

    Attributes:
        ranges: one row per range, with its ``group``, total ``amount`` and starting ``offset``
            within the group.
    """

    def __init__(self, rows: DataFrame, group: str, key: str, amount: str):
        prefix_bits = (
            _RANGES_PER_PARTITION * shuffle_partitions(rows) - 1
        ).bit_length()
        # Struct equality is null-safe for fields, so a null group needs no special handling.
        key_range = f"struct({group}, shiftright({key}, {64 - prefix_bits}) AS part) AS key_range"
        self._rows = rows.selectExpr("*", key_range)
        self._key, self._amount = key, amount
        cumsum = (
            f"sum(amount) OVER (PARTITION BY key_range.{group} ORDER BY key_range.part)"
        )
        self.ranges = stored(
            self._rows.groupBy("key_range")
            .agg(*aliased_columns(amount=f"sum({amount})"))
            .selectExpr(
                "*", f"key_range.{group} AS {group}", f"{cumsum} - amount AS offset"
            )
        )

    def apply(self, ties: str, ranges: DataFrame | None = None) -> DataFrame:
        """Add each row's exclusive prefix sum in its group as ``before``, shuffling the rows once.

        Args:
            ties: SQL expressions that break ties between rows with equal keys.
            ranges: ``self.ranges`` with extra columns to join onto every row of each range.
        """
        ranges = self.ranges if ranges is None else ranges
        extra_cols = [
            name for name in ranges.columns if name not in self.ranges.columns
        ]
        window = f"PARTITION BY key_range ORDER BY {self._key}, {ties} ROWS UNBOUNDED PRECEDING"
        prefix_sum = (
            f"offset + sum({self._amount}) OVER ({window}) - ({self._amount}) AS before"
        )
        # Match the join key types so the window can reuse the join's partitioning.
        join_key = F.col("key_range").cast(ranges.schema["key_range"].dataType)
        rows = self._rows.withColumn("key_range", join_key)
        joined = rows.join(
            ranges.select("key_range", "offset", *extra_cols), "key_range"
        )
        return joined.selectExpr("*", prefix_sum).drop("key_range", "offset")
