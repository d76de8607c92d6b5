"""Learn the label-to-partner mapping from data instead of maintaining rules by hand."""

from datetime import date

from pyspark.sql import DataFrame

from ticketloom.functions.expressions import aliased_columns, time_literal
from ticketloom.learning.text_classifier import classify, letter_groups
from ticketloom.model.terms import IS_EMAIL_MATCH
from ticketloom.sources.scratch import checkpoint_dataframe


def learn_label_partners(attributed: DataFrame, train_before: date) -> DataFrame:
    """Predict each label's partner from email-matched tickets created before ``train_before``.

    Labels seen in training map to their most frequent partner. Unseen labels fall back to a text
    classifier, whose prediction also counts as one extra vote in the confidence of seen labels.
    """
    is_training = f"{IS_EMAIL_MATCH} AND created_at < {time_literal(train_before)}"
    votes = checkpoint_dataframe(
        attributed.filter("partner_label != ''")
        .groupBy(
            "partner_label",
            *aliased_columns(answer=f"if({is_training}, partner_id, NULL)"),
        )
        .agg(*aliased_columns(tickets="count(*)"))
        .selectExpr(
            "partner_label", "answer", "if(answer IS NULL, 0, tickets) AS weight"
        )
    )
    labels = votes.groupBy("partner_label").agg(
        *aliased_columns(
            training_tickets="sum(weight)",
            favourite="min_by(answer, struct(-weight, answer))",
            votes="max(weight)",
        )
    )
    classifier_vote = (
        "if(predicted = coalesce(favourite, predicted), confidence, 0 * confidence)"
    )
    return classify(
        labels, votes.filter("weight > 0"), "partner_label", letter_groups
    ).selectExpr(
        "partner_label",
        "training_tickets",
        "coalesce(favourite, predicted) AS predicted_partner_id",
        f"(votes + {classifier_vote}) / (training_tickets + 1) AS confidence",
    )
