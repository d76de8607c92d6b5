"""Estimate the effect of fund closes on partner ticket volume and forecast the next year."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.clock import months_between
from ticketloom.functions.expressions import date_literal, aliased_columns, time_literal
from ticketloom.operators.least_squares import slopes_within_groups
from ticketloom.operators.rows import union_by_name
from ticketloom.sources.scratch import checkpoint_dataframe

HORIZON_MONTHS = 12

_EFFECTS = {
    "closes": "closes_in_month",
    "cancellations": "cancelled_closes",
    "capital_millions": "total_aum_closing_gbp / 1e6",
}

# Features for a month's exposure to nearby closes. `lag` is the offset in days from the close.
_LAGS = "sequence(-14, 6)"
_EXPOSURES = {
    "early_run_up": "sum(if(lag < -7, closes, 0))",
    "run_up": "sum(if(lag BETWEEN -7 AND -1, closes, 0))",
    "aftermath": "sum(if(lag >= 0, closes, 0))",
    "capital_near": "sum(if(lag >= -7, capital, 0))",
}

# Half-life of the exponential decay applied to the weights of past months.
_HALF_LIFE_MONTHS = 24

# A small ridge penalty keeps the fit well defined when the exposure features are collinear.
_REGULARISATION = 1e-3


def fit_close_effects(mart: DataFrame, as_of: date) -> DataFrame:
    """Estimate extra tickets per close, cancellation and million GBP closing before ``as_of``.

    Uses partner fixed effects so that partner size does not confound the effect of closes.
    """
    train = mart.filter(
        f"partner_id IS NOT NULL AND ticket_month < {time_literal(as_of)}"
    )
    slopes, n_obs = slopes_within_groups(
        train, "total_tickets", [*_EFFECTS.values()], "partner_id"
    )
    terms = [
        F.struct(F.lit(term), F.lit(slope).cast("double"), F.lit(n_obs).cast("bigint"))
        for term, slope in zip(_EFFECTS, slopes or [None] * len(_EFFECTS))
    ]
    one_row = mart.sparkSession.range(1, numPartitions=1)
    return one_row.select(F.inline(F.array(*terms))).toDF(
        "term", "coefficient", "observations"
    )


def forecast_partner_tickets(
    attributed: DataFrame, closes: DataFrame, partners: DataFrame, start: date
) -> DataFrame:
    """Forecast tickets per partner for the twelve months from ``start``, training on prior months.

    Monthly volume is modelled as the partner's base rate times a relative rate (``shape``). The
    relative rate is a linear function of time and above-average exposure to closes, pooled across
    partners. Close status is excluded because it is not known at forecast time.
    """
    if start.day != 1:
        raise ValueError(f"a forecast starts on the first of a month, not on {start}")
    panel = checkpoint_dataframe(
        _build_panel(attributed, closes, partners, date_literal(start))
    )
    window = "OVER (PARTITION BY partner_id)"
    base_rate = f"try_divide(sum(recency * tickets) {window}, sum(recency * days * shape) {window})"
    prior_year_total = f"sum(if(step BETWEEN -12 AND -1, tickets, 0)) {window}"
    return (
        _fit_relative_rates(panel)
        .selectExpr(
            "partner_id",
            "month_start",
            "tickets AS actual_tickets",
            f"{prior_year_total} / 12 AS baseline_tickets",
            f"round(coalesce({base_rate}, 0) * days * shape, 2) AS predicted_tickets",
        )
        .filter(f"month_start >= {date_literal(start)}")
    )


def _build_panel(
    attributed: DataFrame, closes: DataFrame, partners: DataFrame, start: str
) -> DataFrame:
    """Build monthly rows from each partner's first ticket. ``step`` is months since ``start``."""
    month = aliased_columns(step=months_between(start, "created_at"))
    volumes = attributed.groupBy("partner_id", *month).agg(
        *aliased_columns(tickets="count(*)")
    )
    forecast_months = partners.selectExpr(
        "partner_id",
        f"explode(sequence(0, {HORIZON_MONTHS - 1})) AS step",
        "0L AS tickets",
    )
    next_step = "lead(step) OVER (PARTITION BY partner_id ORDER BY step)"
    partner_months = (
        union_by_name(
            [volumes.join(partners, "partner_id", "left_semi"), forecast_months]
        )
        .filter(f"step < {HORIZON_MONTHS}")
        .groupBy("partner_id", "step")
        .agg(*aliased_columns(raised="sum(tickets)"))
        .selectExpr(
            "partner_id", "raised", "step AS busy", f"{next_step} - 1 AS quiet_until"
        )
        .selectExpr("*", "explode(sequence(busy, coalesce(quiet_until, busy))) AS step")
        .selectExpr(
            "partner_id",
            "step",
            f"add_months({start}, step) AS month_start",
            "if(step = busy, raised, 0) AS tickets",
        )
    )
    # Treat a month with no tickets for any partner as missing data rather than zero volume.
    is_history = "step < 0 AND sum(tickets) OVER (PARTITION BY step) > 0"
    mean_sql = (
        "avg(if(recency > 0 OR step >= 0, {}, NULL)) OVER (PARTITION BY partner_id)"
    )
    ratios = [
        f"coalesce(try_divide({name}, {mean_sql.format(name)}), 1)"
        for name in _EXPOSURES
    ]
    return (
        partner_months.join(
            _compute_exposures(closes, start), ["partner_id", "step"], "left"
        )
        .fillna(0, list(_EXPOSURES))
        .selectExpr(
            "*", f"if({is_history}, pow(2, step / {_HALF_LIFE_MONTHS}), 0) AS recency"
        )
        .selectExpr(
            *partner_months.columns,
            "recency",
            "day(last_day(month_start)) AS days",
            f"array(step / 12, {', '.join(ratios)}) AS signals",
        )
    )


def _compute_exposures(closes: DataFrame, start: str) -> DataFrame:
    step = months_between(start, "date_add(scheduled_close_date, lag)")
    return (
        closes.groupBy("partner_id", "scheduled_close_date")
        .agg(
            *aliased_columns(
                closes="count(*)",
                capital="sum(double(greatest(total_committed_aum, 0)))",
            )
        )
        .selectExpr("*", f"explode({_LAGS}) AS lag")
        .groupBy("partner_id", *aliased_columns(step=step))
        .agg(*aliased_columns(**_EXPOSURES))
    )


def _fit_relative_rates(panel: DataFrame) -> DataFrame:
    """Fit each month's daily rate relative to the partner mean, weighted by volume and recency."""
    window = "OVER (PARTITION BY partner_id)"
    mean_rate = f"sum(recency * tickets) {window} / sum(recency * days) {window}"
    features = panel.withColumn("features", array_to_vector("signals"))
    train = (
        features.filter("recency > 0")
        .selectExpr("*", f"{mean_rate} AS rate")
        .filter("rate > 0")
        .selectExpr(
            "features", "tickets / days / rate AS label", "recency * rate AS weight"
        )
    )
    if train.isEmpty():
        return panel.withColumn("shape", F.lit(1.0))
    model = LinearRegression(
        weightCol="weight", regParam=_REGULARISATION, solver="normal"
    ).fit(train)
    return model.transform(features).withColumn(
        "shape", F.expr("greatest(prediction, 0)")
    )
