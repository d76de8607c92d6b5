"""Topic and resolution time predictions for newly created tickets."""

from datetime import date

from pyspark.sql import DataFrame

from ticketloom.functions.clock import hour_boundaries_between
from ticketloom.functions.expressions import aliased_columns, time_literal
from ticketloom.functions.text import main_topic, normalised
from ticketloom.learning.text_classifier import classify, words
from ticketloom.operators.joins import join_lookup
from ticketloom.operators.rows import with_subtotals
from ticketloom.sources.scratch import written

# Sample size at which a group's median gets the same weight as the coarser estimate it refines.
_SMOOTHING_TICKETS = 25


def predict_ticket_topic(tickets: DataFrame, train_before: date) -> DataFrame:
    """Train on the subjects of earlier tagged tickets and predict the main topic of the rest."""
    is_training = (
        f"actual_topic IS NOT NULL AND created_at < {time_literal(train_before)}"
    )
    with_topic = tickets.selectExpr("*", f"{main_topic('tags')} AS actual_topic")
    examples = with_topic.filter(is_training).select(
        "subject", *aliased_columns(answer="actual_topic", weight="1")
    )
    predictions = classify(
        with_topic.filter(f"({is_training}) IS NOT TRUE"), examples, "subject", words
    )
    return predictions.selectExpr(
        "ticket_id", "actual_topic", "predicted AS predicted_topic"
    )


def predict_resolution_hours(tickets: DataFrame, train_before: date) -> DataFrame:
    """Predict resolution hours for later tickets from those resolved before ``train_before``.

    The prediction is the median for the ticket's priority and main topic, since the median
    minimises absolute error. Smaller groups are shrunk more strongly towards a baseline: the
    overall median, scaled by one factor for the priority and one for the topic.
    """
    cutoff = time_literal(train_before)
    hours = hour_boundaries_between("created_at", "resolved_at")
    features = tickets.selectExpr(
        "ticket_id",
        "created_at",
        "resolved_at",
        f"if(resolved_at >= created_at, {hours}, NULL) AS actual_hours",
        f"coalesce({normalised('priority')}, '') AS priority",
        f"coalesce(lower({main_topic('tags')}), '') AS topic",
    )
    medians = _compute_log_medians(
        features.filter(f"actual_hours IS NOT NULL AND resolved_at < {cutoff}")
    )

    overall_median = (
        medians.filter("grain = 'all'")
        .agg(*aliased_columns(overall="max(typical)"))
        .scalar()
    )
    holdout = features.filter(f"created_at >= {cutoff}").withColumn(
        "overall", overall_median
    )
    for keys in (["priority"], ["topic"], ["priority", "topic"]):
        grain = "_".join(keys)
        grain_medians = medians.filter(f"grain = '{grain}'")
        lookup = grain_medians.selectExpr(
            *keys, f"struct(typical, trust) AS by_{grain}"
        )
        holdout = join_lookup(
            holdout, lookup, keys, spread_by="ticket_id", profile=features
        )

    def weighted_adjustment(grain: str, estimate: str) -> str:
        return f"coalesce(by_{grain}.trust * (by_{grain}.typical - {estimate}), 0)"

    baseline = f"overall + {weighted_adjustment('priority', 'overall')} + {weighted_adjustment('topic', 'overall')}"
    return holdout.selectExpr("*", f"{baseline} AS broad").selectExpr(
        "ticket_id",
        "actual_hours",
        f"if(overall IS NULL, NULL, greatest(expm1(broad + {weighted_adjustment('priority_topic', 'broad')}), 0))"
        " AS predicted_hours",
    )


def _compute_log_medians(examples: DataFrame) -> DataFrame:
    """Compute exact medians per grain from an hourly histogram, log-scaled so that factors add."""
    histogram = examples.groupBy("priority", "topic", "actual_hours").agg(
        *aliased_columns(seen="count(*)")
    )
    return written(
        with_subtotals(
            histogram,
            {"priority": "priority", "topic": "topic"},
            typical="log1p(percentile(actual_hours, 0.5, seen))",
            trust=f"sum(seen) / (sum(seen) + {_SMOOTHING_TICKETS})",
        )
    )
