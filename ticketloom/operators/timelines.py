"""Window operators at daily grain.

Each works on data pre-aggregated to one row per key and day. The size of a window partition is then
bounded by the number of days, regardless of how many events the key has.
"""

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import union_by_name

# (measure, start offset, end offset): an inclusive range of days to sum, relative to the anchor's day.
# A start offset of None means unbounded preceding.
Span = tuple[str, int | None, int]


def with_range_sums(
    anchors: DataFrame,
    daily: DataFrame,
    key: str,
    day_col: str,
    spread_by: str,
    **spans: Span,
) -> DataFrame:
    """Add to each anchor row the sums of its key's ``daily`` measures over relative date ranges.

    Equivalent to a range join, but without producing anchor-day pairs. Sums are 0 for empty ranges
    and for anchors with a null key or day.
    """

    def range_sum(measure: str, start_offset: int | None, end_offset: int) -> str:
        window_frame = (
            f"RANGE BETWEEN {_frame_bound(start_offset)} AND {_frame_bound(end_offset)}"
        )
        return f"sum({measure}) OVER (PARTITION BY {key} ORDER BY unix_date({day_col}) {window_frame})"

    totals = (
        _build_timeline(anchors, daily, key, day_col)
        .select(
            key,
            day_col,
            "_asked",
            *aliased_columns(
                **{name: range_sum(*span) for name, span in spans.items()}
            ),
        )
        .filter("_asked")
        .drop("_asked")
    )
    return join_lookup(anchors, totals, [key, day_col], spread_by).fillna(
        0, list(spans)
    )


def next_events(
    facts: DataFrame, events: DataFrame, key: str, day_col: str
) -> DataFrame:
    """For each key and day in ``facts``, return the key's next event on or after that day.

    Joining the result back gives a forward as-of join. ``events`` must be unique per key and day.
    """
    payload_cols = ", ".join(
        column for column in events.columns if column not in (key, day_col)
    )
    event_structs = events.selectExpr(key, day_col, f"struct({payload_cols}) AS _event")
    # Descending order makes this a running aggregate, which takes a single pass.
    next_event_expr = (
        f"last(_event, true) OVER (PARTITION BY {key} ORDER BY {day_col} DESC)"
    )
    return (
        _build_timeline(facts, event_structs, key, day_col)
        .selectExpr(key, day_col, "_asked", f"{next_event_expr} AS _next")
        .filter("_asked AND _next IS NOT NULL")
        .selectExpr(key, day_col, "_next.*")
    )


def _build_timeline(
    anchors: DataFrame, daily: DataFrame, key: str, day_col: str
) -> DataFrame:
    anchor_days = anchors.selectExpr(key, day_col, "true AS _asked").distinct()
    return union_by_name([anchor_days, daily]).dropna(subset=[key, day_col])


def _frame_bound(offset: int | None) -> str:
    if offset is None:
        return "UNBOUNDED PRECEDING"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"
