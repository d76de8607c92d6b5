"""Ticket status history derived from the change feed."""

from pyspark.sql import DataFrame

from ticketloom.model.terms import FINISHED_STATUSES, BACKLOG_STATUSES
from ticketloom.operators.spells import build_state_intervals


def ticket_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per interval a ticket spent in the same state. Deletion counts as a state."""
    events = updates.selectExpr(
        "ticket_id AS key",
        "updated_at AS at",
        "update_id AS sequence",
        "if(is_deleted, 'deleted', status) AS state",
    )
    return build_state_intervals(events).selectExpr(
        "key AS ticket_id",
        "spell_number",
        "state",
        "valid_from",
        "valid_to",
        "events AS versions",
        f"(state IN {BACKLOG_STATUSES} AND previous_state IN {FINISHED_STATUSES}) IS TRUE AS is_reopening",
    )
