"""Forecast evaluation metrics. Scored games have the columns `home_win`, `p_raw` and `p_home`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.losses import (
    brier_score,
    predicts_home_win,
    is_correct,
    log_loss,
    squared_error,
)
from formcast.functions.numbers import round_for_comparison
from formcast.functions.odds import implied_prob
from formcast.functions.resampling import times_drawn
from formcast.operators.ordering import with_running_totals
from formcast.operators.splits import TRAIN, VAL
from formcast.schema import GAME_KEYS, LABEL_COL

N_CALIBRATION_BINS = 10
N_RESAMPLES = 400

# American odds strictly between -100 and +100 are invalid.
MIN_MONEYLINE = 100


def loss_aggregates(prob: Column | None = None, prefix: str = "") -> list[Column]:
    """Return the `log_loss` and `brier` aggregates for a probability, by default the `prob` column."""
    label = F.col(LABEL_COL)
    prob = F.col("prob") if prob is None else prob
    return [
        log_loss(label, prob).alias(f"{prefix}log_loss"),
        brier_score(label, prob).alias(f"{prefix}brier"),
    ]


def prob_for_split(split: str) -> Column:
    """Return `prob` for games in the given split and null otherwise, so aggregates ignore other splits."""
    return F.when(F.col("split") == split, F.col("prob"))


def held_out_losses() -> list[Column]:
    """Return the loss aggregates of `prob` over the validation split only."""
    return loss_aggregates(prob_for_split(VAL))


def split_sizes() -> list[Column]:
    """Return the row count aggregates `n_train` and `n_val`."""
    return [
        F.count_if(F.col("split") == split).alias(f"n_{split}")
        for split in (TRAIN, VAL)
    ]


def unpivot_forecasts(
    games: DataFrame, key_col: str, forecasts: Mapping[str | int, Column]
) -> DataFrame:
    """Unpivot to one row per game and forecast, with the forecast's key in `key_col` and its value in `prob`."""
    with_probs = games.withColumn(
        "_probs", F.array(*forecasts.values()).cast("array<double>")
    )
    exploded = with_probs.select(
        "*", F.posexplode_outer("_probs").alias("_place", "prob")
    )
    return exploded.withColumn(key_col, F.lit(list(forecasts))[F.col("_place")]).drop(
        "_probs", "_place"
    )


def unpivot_stages(scored: DataFrame) -> DataFrame:
    """Unpivot to two rows per game, with `prob` for each `stage`: 'raw' and 'calibrated'."""
    return unpivot_forecasts(
        scored, "stage", {"raw": F.col("p_raw"), "calibrated": F.col("p_home")}
    )


def calibration_table(scored: DataFrame) -> DataFrame:
    """Compute the mean forecast and observed win rate per stage in ten equal-width probability bins."""
    bin_no = F.least(
        F.floor(F.col("prob") * N_CALIBRATION_BINS), F.lit(N_CALIBRATION_BINS - 1)
    ).cast("int")
    bins = unpivot_stages(scored).groupBy("stage", bin_no.alias("bin_no"))
    return bins.agg(
        F.count("*").alias("n_games"),
        F.avg("prob").alias("mean_prob"),
        F.avg(LABEL_COL).alias("win_rate"),
    )


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and accuracy per season.

    A home win forms a concordant pair with each loss that has a lower forecast, and ties count as half,
    so running counts over the distinct forecasts avoid comparing all pairs.
    """
    counts_by_prob = scored.groupBy(
        "season", round_for_comparison(F.col("p_home")).alias("prob")
    ).agg(
        F.count_if(F.col(LABEL_COL) == 1).alias("wins"),
        F.count_if(F.col(LABEL_COL) == 0).alias("losses"),
    )
    wins, losses = F.col("wins"), F.col("losses")
    concordant_pairs = F.sum(wins * (F.col("losses_before") + losses / 2))
    by_season = with_running_totals(
        counts_by_prob, ["season"], ["prob"], ["losses"]
    ).groupBy("season")
    return by_season.agg(
        F.sum(wins + losses).alias("n_games"),
        F.sum(wins).alias("n_home_wins"),
        F.try_divide(
            concordant_pairs, F.sum(wins).cast("double") * F.sum(losses)
        ).alias("auc"),
        (
            F.sum(F.when(predicts_home_win(F.col("prob")), wins).otherwise(losses))
            / F.sum(wins + losses)
        ).alias("accuracy"),
    )


def weekly_accuracy(scored: DataFrame) -> DataFrame:
    """Aggregate correct picks, log loss and Brier score per season and week. Also supports streaming input."""
    prob = F.col("p_home")
    return scored.groupBy("season", "week").agg(
        F.count("*").alias("n_games"),
        F.count_if(is_correct(F.col(LABEL_COL), prob)).alias("n_correct"),
        *loss_aggregates(prob),
    )


def compare_with_market(scored: DataFrame) -> DataFrame:
    """Compare model and margin-free market losses per league and season, on games that have odds."""
    label = F.col(LABEL_COL)
    model_prob = F.col("p_home")
    market_prob = F.col("fair_home_prob")
    groups = scored.filter(market_prob.isNotNull()).groupBy("league", "season")
    return groups.agg(
        F.count("*").alias("n_games"),
        brier_score(label, model_prob).alias("model_brier"),
        brier_score(label, market_prob).alias("market_brier"),
        log_loss(label, model_prob).alias("model_log_loss"),
        log_loss(label, market_prob).alias("market_log_loss"),
        F.count_if(
            predicts_home_win(model_prob) != predicts_home_win(market_prob)
        ).alias("n_disagree"),
    )


def training_serving_skew(games: DataFrame, full: Column, served: Column) -> DataFrame:
    """Compare forecasts from serving-time inputs with forecasts from full inputs, per season."""
    abs_diff = F.abs(full - served)
    return games.groupBy("season").agg(
        F.count("*").alias("n_games"),
        brier_score(F.col(LABEL_COL), full).alias("full_brier"),
        brier_score(F.col(LABEL_COL), served).alias("served_brier"),
        F.avg(abs_diff).alias("mean_gap"),
        F.max(abs_diff).alias("max_gap"),
        F.count_if(predicts_home_win(full) != predicts_home_win(served)).alias(
            "n_flipped"
        ),
    )


def backtest_edges(scored: DataFrame, min_edges_pct: Sequence[int]) -> DataFrame:
    """Backtest staking one unit whenever the model's edge exceeds a threshold, per season and threshold."""
    p_home = F.col("p_home")
    home_cols = (p_home, "home_moneyline", "home_score", "away_score")
    away_cols = (1 - p_home, "away_moneyline", "away_score", "home_score")
    sides = scored.select(
        "season",
        F.stack(F.lit(2), *home_cols, *away_cols).alias(
            "chance", "line", "scored", "allowed"
        ),
    )
    candidate_bets = sides.withColumn(
        "min_edge_pct", F.explode(F.lit(list(min_edges_pct)))
    )
    market_prob = F.when(F.abs("line") >= MIN_MONEYLINE, implied_prob(F.col("line")))
    is_bet = F.col("chance") - market_prob > F.col("min_edge_pct") / 100
    won = F.col("scored") > F.col("allowed")
    lost = F.col("scored") < F.col("allowed")
    return candidate_bets.groupBy("season", "min_edge_pct").agg(
        F.count_if(is_bet).alias("n_bets"),
        F.count_if(is_bet & won).alias("n_won"),
        F.sum(
            F.when(is_bet & won, 1 / market_prob - 1)
            .when(is_bet & lost, -1.0)
            .otherwise(0.0)
        ).alias("profit"),
    )


def brier_intervals(
    scored: DataFrame, confidence_level: float = 0.95, n_resamples: int = N_RESAMPLES
) -> DataFrame:
    """Compute each season's Brier score with a bootstrap confidence interval.

    All resamples are summed in one pass, and only their sums are shuffled. Resample 0 is the original
    sample.
    """
    games = scored.select(
        "season",
        F.xxhash64(*GAME_KEYS).alias("game"),
        squared_error(F.col(LABEL_COL), F.col("p_home")).alias("loss"),
    )
    is_original = F.col("resample") == 0
    resamples = games.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples)))
    )
    resamples = resamples.withColumn(
        "times",
        F.when(is_original, 1).otherwise(times_drawn(F.xxhash64("game", "resample"))),
    )
    resample_scores = resamples.groupBy("season", "resample").agg(
        F.sum("times").alias("n_games"),
        F.try_divide(F.sum(F.expr("times * loss")), F.sum("times")).alias("brier"),
    )
    bootstrap_brier = F.when(~is_original, F.col("brier"))
    return resample_scores.groupBy("season").agg(
        F.max(F.when(is_original, F.col("n_games"))).alias("n_games"),
        F.max(F.when(is_original, F.col("brier"))).alias("brier"),
        round_for_comparison(
            F.percentile(bootstrap_brier, (1 - confidence_level) / 2)
        ).alias("brier_low"),
        round_for_comparison(
            F.percentile(bootstrap_brier, (1 + confidence_level) / 2)
        ).alias("brier_high"),
    )
