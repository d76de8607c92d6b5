"""Collapse consecutive events with the same state into intervals (gaps and islands).

A window partitioned by key alone would send all events of a hot key to one task. To support
histories of any length, events are sorted by key and time and split into chunks of bounded size.
Runs are detected within each chunk, then merged across chunks using one summary row per key and chunk.
"""

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.sources.scratch import written

_CHUNK_WINDOW = "PARTITION BY key, chunk"
_ORDERED_CHUNK_WINDOW = f"{_CHUNK_WINDOW} ORDER BY at, sequence"
_CROSS_CHUNK_WINDOW = "PARTITION BY key ORDER BY chunk"


def build_state_intervals(events: DataFrame, chunk_size: int = 20_000) -> DataFrame:
    """Collapse events ``(key, at, sequence, state)`` into one row per run of the same state.

    ``sequence`` breaks timestamp ties, and duplicate events count once. Null is treated as a
    regular state. The result has ``key``, ``spell_number``, ``state``, ``previous_state``,
    ``valid_from``, ``valid_to`` and ``events``.
    """
    sort_cols = ["key", "at", "sequence"]
    # Range partition boundaries are sampled, so materialize the chunks to keep them stable.
    chunked = written(
        events.repartitionByRange(*sort_cols)
        .distinct()
        .sortWithinPartitions(*sort_cols)
        .selectExpr("*", f"monotonically_increasing_id() DIV {chunk_size} AS chunk")
    )
    run_starts = _run_starts(chunked)
    return (
        run_starts.join(_cross_chunk_context(run_starts), ["key", "chunk"])
        .filter("place > 1 OR opens_spell")
        .selectExpr(
            "*",
            f"spells_before + row_number() OVER ({_ORDERED_CHUNK_WINDOW}) AS spell_number",
            f"lead(struct(at, events_before + place AS place)) OVER ({_ORDERED_CHUNK_WINDOW}) AS next_here",
        )
        .selectExpr("*", "coalesce(next_here, next_later) AS next")
        .selectExpr(
            "key",
            "spell_number",
            "state",
            "if(place = 1, carried_state, state_before) AS previous_state",
            "at AS valid_from",
            "next.at AS valid_to",
            "coalesce(next.place, all_events + 1) - events_before - place AS events",
        )
    )


def _run_starts(chunked: DataFrame) -> DataFrame:
    """Return the first event per key and chunk, and every later event that changes the state."""
    return chunked.selectExpr(
        "*",
        f"row_number() OVER ({_ORDERED_CHUNK_WINDOW}) AS place",
        f"lag(state) OVER ({_ORDERED_CHUNK_WINDOW}) AS state_before",
        f"count(*) OVER ({_CHUNK_WINDOW}) AS size",
    ).filter("place = 1 OR state IS DISTINCT FROM state_before")


def _cross_chunk_context(run_starts: DataFrame) -> DataFrame:
    """For each key and chunk, summarize the key's preceding and following chunks."""
    summaries = run_starts.groupBy("key", "chunk").agg(
        *aliased_columns(
            size="max(size)",
            changes="count(*) - 1",
            first_state="min_by(state, place)",
            last_state="max_by(state, place)",
            first_event="min(struct(at, place))",
            first_change="min(if(place > 1, struct(at, place), NULL))",
        )
    )
    starts_new_run = "events_before = 0 OR first_state IS DISTINCT FROM carried_state"
    later_chunks_window = (
        f"{_CROSS_CHUNK_WINDOW} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    first_run_start = "if(start IS NULL, NULL, struct(start.at, events_before + start.place AS place))"
    return (
        summaries.selectExpr(
            "*",
            f"lag(last_state) OVER ({_CROSS_CHUNK_WINDOW}) AS carried_state",
            f"sum(size) OVER ({_CROSS_CHUNK_WINDOW}) - size AS events_before",
            "sum(size) OVER (PARTITION BY key) AS all_events",
        )
        .selectExpr("*", f"{starts_new_run} AS opens_spell")
        .selectExpr(
            "*",
            "changes + int(opens_spell) AS spells",
            "if(opens_spell, first_event, first_change) AS start",
        )
        .selectExpr(
            "key",
            "chunk",
            "opens_spell",
            "carried_state",
            "events_before",
            "all_events",
            f"sum(spells) OVER ({_CROSS_CHUNK_WINDOW}) - spells AS spells_before",
            f"last({first_run_start}, true) OVER ({later_chunks_window}) AS next_later",
        )
    )
