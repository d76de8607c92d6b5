"""Aggregates over resolved tickets, shared by several marts.

Each row is weighted by ``copies``, so a mart can be built from pre-aggregated matches without
exploding a ticket into one row per investor with the same name.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from ticketloom.functions.expressions import aliased_columns
from ticketloom.model.terms import INVESTOR, IS_FINISHED, MANAGER, PRIORITIES, STAFF


@dataclass(frozen=True)
class MergeableAggregates:
    """Aggregates that can be computed as partial results and then merged.

    Attributes:
        sums: additive aggregate expressions, such as counts, keyed by output name.
        lowest, highest: the columns to aggregate with min and max, keyed by output name.
    """

    sums: dict[str, str]
    lowest: dict[str, str] = field(default_factory=dict)
    highest: dict[str, str] = field(default_factory=dict)

    def of_tickets(self) -> list[Column]:
        """Return the expressions that aggregate ticket rows."""
        min_exprs = {name: f"min({column})" for name, column in self.lowest.items()}
        max_exprs = {name: f"max({column})" for name, column in self.highest.items()}
        return aliased_columns(**self.sums, **min_exprs, **max_exprs)

    def of_parts(self, weight: str = "1") -> list[Column]:
        """Return the expressions that merge partial aggregates, scaling the sums by ``weight``."""
        sums = {name: f"sum({name} * {weight})" for name in self.sums}
        min_cols, max_cols = (
            {name: name for name in cols} for cols in (self.lowest, self.highest)
        )
        return MergeableAggregates(sums, min_cols, max_cols).of_tickets()


def with_row_weights(resolved: DataFrame) -> DataFrame:
    """Add the ``copies`` weight column with a value of 1, unless it already exists."""
    return (
        resolved
        if "copies" in resolved.columns
        else resolved.selectExpr("*", "1L AS copies")
    )


def count_tickets_if(condition: str) -> str:
    """Return a SQL expression for the weighted count of tickets that satisfy ``condition``."""
    return f"sum(if({condition}, copies, 0))"


TIMED_TICKETS = count_tickets_if("resolution_hours IS NOT NULL")
TOTAL_HOURS = "sum(coalesce(resolution_hours, 0) * copies)"

REQUESTER_COUNTS = {
    "tickets_from_investors": count_tickets_if(f"requester_type = '{INVESTOR}'"),
    "tickets_from_rms": count_tickets_if(f"requester_type = '{MANAGER}'"),
    "tickets_from_internal": count_tickets_if(f"requester_type = '{STAFF}'"),
}

WORKLOAD_COUNTS = {
    "total_tickets": "sum(copies)",
    "tickets_open": count_tickets_if("status = 'open'"),
    "tickets_pending": count_tickets_if("status = 'pending'"),
    "tickets_resolved_closed": count_tickets_if(IS_FINISHED),
    **{
        f"tickets_{level}": count_tickets_if(f"priority = '{level}'")
        for level in PRIORITIES
    },
}
