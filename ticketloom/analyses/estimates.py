"""Approximations from fixed-size sketches, where exact results would shuffle most of the tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import month_start, whole_seconds_between
from ticketloom.functions.expressions import aliased_columns
from ticketloom.operators.rows import with_subtotals
from ticketloom.operators.sizes import shuffle_partitions

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def approx_distinct_requesters(attributed_tickets: DataFrame) -> DataFrame:
    """Estimate distinct requesters per month and partner, merging HLL sketches for subtotals."""
    sketch_expr = f"hll_sketch_agg(requester_email, {_REGISTER_BITS})"
    monthly_sketches = (
        attributed_tickets.filter("created_at IS NOT NULL AND requester_email != ''")
        .groupBy(*aliased_columns(ticket_month=month_start("created_at")), "partner_id")
        .agg(*aliased_columns(tickets="count(*)", senders=sketch_expr))
    )
    return with_subtotals(
        monthly_sketches,
        {"month": "ticket_month", "partner": "partner_id"},
        tickets="sum(tickets)",
        requesters="hll_sketch_estimate(hll_union_agg(senders))",
    )


def approx_resolution_quantiles(tickets: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times in seconds, per month and priority."""
    duration_expr = whole_seconds_between("created_at", "resolved_at")
    quantiles_expr = f"approx_percentile({duration_expr}, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        tickets.filter("resolved_at >= created_at")
        .groupBy(*aliased_columns(ticket_month=month_start("created_at")), "priority")
        .agg(*aliased_columns(tickets="count(*)", waits=quantiles_expr))
        .selectExpr(
            "* EXCEPT (waits)",
            "waits[0] AS p50_seconds",
            "waits[1] AS p90_seconds",
            "waits[2] AS p99_seconds",
        )
    )


def approx_heavy_requesters(tickets: DataFrame, min_share: float) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of the staged tickets with an email.

    A frequent-items sketch with ``2 / min_share`` counters finds every heavy hitter, plus some false
    positives. A second scan counts only those candidates, which avoids shuffling all addresses.
    """
    emails = tickets.select("requester_email").filter("requester_email != ''")
    candidates = (
        emails.coalesce(shuffle_partitions(emails))
        .freqItems(["requester_email"], min_share / 2)
        .selectExpr("explode(requester_email_freqItems) AS candidate")
    )
    # Non-candidates are grouped under a null key so that they still count towards the total.
    return (
        emails.join(
            F.broadcast(candidates), F.expr("requester_email = candidate"), "left"
        )
        .groupBy("candidate")
        .agg(*aliased_columns(estimated_tickets="count(*)"))
        .selectExpr("*", "estimated_tickets / sum(estimated_tickets) OVER () AS share")
        .filter(F.col("candidate").isNotNull() & (F.col("share") >= min_share))
        .selectExpr("candidate AS requester_email", "estimated_tickets")
    )
