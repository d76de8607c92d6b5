"""Point-in-time (as-of) lookups of a key's state.

Most keys have a short history, which is collected into an array and searched within one row. Longer
histories take several more shuffles, but never cross join a key's timestamps with its periods.
"""

from pyspark.sql import DataFrame

from ticketloom.functions.clock import day_of
from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.joins import join_grouped_lookup, join_lookup
from ticketloom.operators.rows import union_by_name
from ticketloom.operators.sieves import frequent_key_predicate
from ticketloom.sources.scratch import written

# Sentinel timestamps that sort before and after all real values.
DAWN = "TIMESTAMP_NTZ '0001-01-01'"
DUSK = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"

# Maximum number of changes or periods per key to collect into a single row.
SHORT_HISTORY_LIMIT = 32

_DAY_WINDOW = "PARTITION BY key ORDER BY day"
_PRECEDING_DAYS_WINDOW = (
    f"{_DAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def as_of_join(
    facts: DataFrame, changes: DataFrame, key: str, time: str, name: str, spread_by: str
) -> DataFrame:
    """Add column ``name`` to each fact with the latest state of expression ``key`` as of ``time``.

    ``changes`` must have at most one ``state`` per ``key`` and ``at``, and no nulls. Facts with a
    null key or no prior change get null, and null-key facts are not shuffled. Both inputs are read
    several times, so they should be materialized.
    """
    keyed_facts = facts.selectExpr("*", f"{key} AS key", f"{time} AS at")
    facts_to_join = keyed_facts.filter("key IS NOT NULL")
    parts = [keyed_facts.filter("key IS NULL")]
    is_long = frequent_key_predicate(changes, "key", SHORT_HISTORY_LIMIT)
    if is_long is not None:
        parts.append(
            _as_of_by_day(
                facts_to_join.filter(is_long), changes.filter(is_long), name, spread_by
            )
        )
        facts_to_join = facts_to_join.filter(~is_long)
        changes = changes.filter(~is_long)

    history_agg = aliased_columns(
        _history="sort_array(collect_list(struct(at, state)))"
    )
    histories = changes.groupBy("key").agg(*history_agg)
    latest = "try_element_at(filter(_history, each -> each.at <= at), -1).state"
    joined = join_grouped_lookup(
        facts_to_join, histories, "key", spread_by, profile=facts_to_join
    )
    return union_by_name(
        [*parts, joined.selectExpr("*", f"{latest} AS {name}")]
    ).select(*facts.columns, name)


def holders_over_time(periods: DataFrame) -> DataFrame:
    """Return each key's holder count and minimum holder over time, as ``changes`` for ``as_of_join``.

    A ``holder`` is active for its ``key`` from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive, or open-ended if null). The state has the fields ``holders`` and ``lowest``.
    """
    periods = written(periods)
    is_long = frequent_key_predicate(periods, "key", SHORT_HISTORY_LIMIT)
    if is_long is None:
        return _holders_in_one_row(periods)
    short_histories = periods.filter(~is_long)
    long_histories = written(periods.filter(is_long))
    return union_by_name(
        [_holders_in_one_row(short_histories), _holders_by_blocks(long_histories)]
    )


def _as_of_by_day(
    keyed_facts: DataFrame, changes: DataFrame, name: str, spread_by: str
) -> DataFrame:
    """Compute ``as_of_join`` for histories of any length. Facts must already have ``key`` and ``at``.

    Lookup times and changes are sorted together per key and day, with the last state forward-filled
    from earlier days, so no task processes the whole history of a hot key.
    """
    lookup_times = keyed_facts.select("key", "at").dropna().distinct()
    timeline = union_by_name([changes, lookup_times]).selectExpr(
        "*", f"{day_of('at')} AS day"
    )
    day_start_states = (
        timeline.groupBy("key", "day")
        .agg(*aliased_columns(state="max_by(state, if(state IS NULL, NULL, at))"))
        .selectExpr(
            "key", "day", f"last(state, true) OVER ({_PRECEDING_DAYS_WINDOW}) AS state"
        )
        .filter("state IS NOT NULL")
    )
    latest = "last(state, true) OVER (PARTITION BY key, day ORDER BY at NULLS FIRST, state IS NULL)"
    forward_filled = union_by_name([timeline, day_start_states]).selectExpr(
        "*", f"{latest} AS {name}"
    )
    state_lookup = forward_filled.filter(
        f"state IS NULL AND {name} IS NOT NULL"
    ).select("key", "at", name)
    return join_lookup(
        keyed_facts,
        written(state_lookup),
        ["key", "at"],
        spread_by,
        profile=keyed_facts,
    )


def _holders_in_one_row(periods: DataFrame) -> DataFrame:
    """Compute ``holders_over_time`` for keys with few periods."""
    change_points = "array_compact(array_union(periods.valid_from, periods.valid_to))"
    is_active = (
        "each.valid_from <= at AND (each.valid_to IS NULL OR at < each.valid_to)"
    )
    state = "struct(bigint(size(held)) AS holders, array_min(held) AS lowest)"
    return (
        periods.groupBy("key")
        .agg(
            *aliased_columns(
                periods="collect_list(struct(holder, valid_from, valid_to))"
            )
        )
        .selectExpr("*", f"explode({change_points}) AS at")
        .selectExpr("key", "at", f"filter(periods, each -> {is_active}).holder AS held")
        .selectExpr("key", "at", f"{state} AS state")
    )


def _holders_by_blocks(periods: DataFrame) -> DataFrame:
    """Compute ``holders_over_time`` with a segment tree, for any number of materialized periods.

    A key's change points are numbered. Each period is split into aligned blocks of 1, 2, 4...
    points, at most two per size, and each point looks up its enclosing block of each size. A key
    with ``n`` periods therefore produces ``n log n`` rows rather than ``n`` squared.
    """
    change_points = written(_number_change_points(periods))
    index_ranges = periods
    for bound in ("from", "to"):
        indices = change_points.toDF(
            "key", f"valid_{bound}", f"number_{bound}", f"moments_{bound}"
        )
        index_ranges = join_lookup(
            index_ranges, indices, ["key", f"valid_{bound}"], "holder", profile=periods
        )

    def explode_levels(count_col: str) -> str:
        return f"explode(sequence(0, length(bin({count_col})) - 1)) AS level"

    blocks = written(
        index_ranges.selectExpr("*", explode_levels("moments_from"))
        .selectExpr(
            "*",
            "-shiftright(-number_from, level) AS low",
            "shiftright(coalesce(number_to, moments_from), level) AS high",
        )
        .filter("low < high")
        .selectExpr(
            "*", "stack(2, low, low % 2, high - 1, high % 2) AS (block, is_left_over)"
        )
        .filter("is_left_over = 1")
        .groupBy("key", "level", "block")
        .agg(*aliased_columns(holders="count(*)", lowest="min(holder)"))
    )
    point_blocks = change_points.selectExpr("*", explode_levels("moments"))
    point_blocks = point_blocks.selectExpr("*", "shiftright(number, level) AS block")
    state = "struct(coalesce(sum(holders), 0) AS holders, min(lowest) AS lowest)"
    joined = join_lookup(
        point_blocks, blocks, ["key", "level", "block"], spread_by="number"
    )
    return joined.groupBy("key", "at").agg(*aliased_columns(state=state))


def _number_change_points(periods: DataFrame) -> DataFrame:
    """Number each key's distinct period boundaries in time order.

    The result has ``key``, ``at``, the zero-based index ``number`` and the per-key count ``moments``.
    """
    change_points = (
        periods.selectExpr(
            "key", "explode(array_compact(array(valid_from, valid_to))) AS at"
        )
        .distinct()
        .selectExpr("*", f"{day_of('at')} AS day")
    )
    day_offsets = (
        change_points.groupBy("key", "day")
        .agg(*aliased_columns(size="count(*)"))
        .selectExpr(
            "key",
            "day",
            f"sum(size) OVER ({_DAY_WINDOW}) - size AS earlier",
            "sum(size) OVER (PARTITION BY key) AS moments",
        )
    )
    index_expr = (
        "earlier + row_number() OVER (PARTITION BY key, day ORDER BY at) - 1 AS number"
    )
    return change_points.join(day_offsets, ["key", "day"]).selectExpr(
        "key", "at", index_expr, "moments"
    )
