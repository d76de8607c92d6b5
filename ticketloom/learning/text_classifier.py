"""A naive Bayes classifier for short texts, with any number of classes and tokens.

The model is a table of token-class pairs, and texts are scored by joining to it. Each token's
class-conditional probability is interpolated with its overall probability. Tokens seen with a class
therefore raise its score, while unseen pairs contribute nothing and need not be stored.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns, text_literal
from ticketloom.operators.joins import LookupSkew, join_lookup
from ticketloom.sources.scratch import written

# Interpolation weight of the class-conditional probability relative to the overall probability.
_OWN_WEIGHT = 4

# Subtracted from every token-class count, since a single co-occurrence is weak evidence.
_DISCOUNT = 0.75

# Pseudo-count added to each class's token total to avoid overfitting to a single example.
_UNSEEN_TOKENS = 20

_LETTERS = text_literal(r"\p{L}+")


def words(text: str) -> str:
    """Build a SQL expression that tokenises text into lowercase runs of letters."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), {_LETTERS}, 0)"


def letter_groups(text: str) -> str:
    """Build a SQL expression for character 4-grams, which tolerate typos and abbreviations."""
    return f"regexp_extract_all(concat(' ', {text}, ' '), '(?s)(?=(....))')"


def classify(
    df: DataFrame, examples: DataFrame, text: str, tokenise: Callable[[str], str]
) -> DataFrame:
    """Add the ``predicted`` class for the column ``text``, and a ``confidence`` from 0 to 1.

    ``examples`` must have the same text column, a class label in ``answer`` and a ``weight`` of at
    least 1. Both new columns are null if there are no examples. The first column of ``df`` must
    identify its rows.
    """
    # Add the empty token to every text as a bias term that carries the class priors.
    token_set = F.expr(f"sort_array(array_union(array(''), {tokenise(text)}))")
    log_odds = _compute_token_log_odds(examples.withColumn("bag", token_set))
    tokenised = df.withColumn("bag", token_set).selectExpr(
        "*", "xxhash64(bag) AS question"
    )
    distinct_inputs = written(tokenised.select("question", "bag").distinct())
    input_tokens = distinct_inputs.selectExpr(
        "question", "size(bag) - 1 AS tokens", "explode(bag) AS token"
    )
    token_scores = join_lookup(
        input_tokens,
        log_odds,
        ["token"],
        "question",
        how="inner",
        repeats=LookupSkew(log_odds, "answer"),
    )

    # Apply temperature scaling: tokens in a text are correlated, so the raw odds are overconfident.
    odds = "exp((score - max(score) OVER (PARTITION BY question)) / sqrt(greatest(tokens, 1)))"
    predictions = written(
        token_scores.groupBy("question", "tokens", "answer")
        .agg(*aliased_columns(score="sum(gain)"))
        .selectExpr("*", f"{odds} AS odds")
        .groupBy("question")
        .agg(
            *aliased_columns(
                predicted="min_by(answer, struct(-round(score, 9), answer))",
                confidence="1 / sum(odds)",
            )
        )
    )
    classified = join_lookup(
        tokenised, predictions, ["question"], spread_by=df.columns[0]
    )
    return classified.select(*df.columns, "predicted", "confidence")


def _compute_token_log_odds(examples: DataFrame) -> DataFrame:
    """Compute the log-odds contribution of each observed (``token``, ``answer``) pair."""
    pair_counts = written(
        examples.selectExpr("answer", "weight", "explode(bag) AS token")
        .groupBy("token", "answer")
        .agg(*aliased_columns(together="sum(weight)"))
    )
    token_totals = pair_counts.groupBy("token").agg(
        *aliased_columns(of_token="sum(together)")
    )
    class_totals = pair_counts.groupBy("answer").agg(
        *aliased_columns(of_answer="sum(together)")
    )
    with_token_totals = join_lookup(
        pair_counts, token_totals, ["token"], spread_by="answer"
    )
    likelihood = f"(together - {_DISCOUNT}D) / (of_answer + {_UNSEEN_TOKENS})"
    log_odds = f"log1p({_OWN_WEIGHT} * {likelihood} * overall / of_token)"
    return written(
        join_lookup(
            with_token_totals,
            class_totals,
            ["answer"],
            spread_by="token",
            profile=pair_counts,
        )
        .withColumn("overall", pair_counts.agg(F.sum("together")).scalar())
        .selectExpr(
            "token", "answer", f"if(token = '', ln(together), {log_odds}) AS gain"
        )
    )
