"""Score matchups from a snapshot of team form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formcast.functions.losses import predicts_home_win
from formcast.functions.numbers import round_for_comparison, finite_or_zero
from formcast.models.bundle import Bundle, with_calibrated_prob
from formcast.operators.form import FORM_MEANS
from formcast.operators.lookup import Lookup
from formcast.operators.training_set import FORM_DIFFS, add_form_diffs
from formcast.packing import (
    FEATURES_COL,
    reindex_packed,
    pack_columns,
    get_packed_names,
)
from formcast.schema import SIDES

SCORED = "scored"

_MAX_TEAMS_IN_ERROR = 20


def build_form_lookup(snapshot: DataFrame | Lookup, by: Sequence[str] = ()) -> Lookup:
    """Build a `Lookup` from a snapshot. Reuse it when scoring many tables to avoid recomputing the snapshot."""
    if isinstance(snapshot, Lookup):
        return snapshot
    return Lookup(snapshot.select(*by, "team", F.col(FORM_MEANS).alias("form")))


def attach_snapshots(
    games: DataFrame,
    snapshot: DataFrame | Lookup,
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `home_form` and `away_form`, joining on the team and any additional join keys in `by`."""
    return build_form_lookup(snapshot, by).attach_sides(games, by, how)


def with_serving_features(
    games: DataFrame, feature_cols: Sequence[str], fill_first: bool = False
) -> DataFrame:
    """Add `features`, in `feature_cols` order, to games that have both form columns and `home_field`.

    A matchup is not a scheduled game, so its rest, division and market features are all 0.
    """
    cleaned = games.withColumn(
        "home_field", finite_or_zero(F.col("home_field").cast("double"))
    )
    inputs = pack_columns(
        add_form_diffs(cleaned, fill_first),
        [FORM_DIFFS, "home_field"],
        keep=["home_field"],
    )
    return reindex_packed(inputs, feature_cols)


def matchup_features(
    matchups: DataFrame, snapshot: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add the model input `features` to each matchup whose teams are both in the snapshot."""
    return with_serving_features(
        attach_snapshots(matchups, snapshot), feature_cols
    ).drop("home_form", "away_form")


def score_matchups(
    matchups: DataFrame, snapshot: DataFrame, bundle: Bundle, by: Sequence[str] = ()
) -> DataFrame:
    """Add `p_raw` and `p_home` to each matchup whose teams are both in the snapshot."""
    return _score_forms(attach_snapshots(matchups, snapshot, by=by), bundle)


def score_matchups_with_status(
    matchups: DataFrame, snapshot: DataFrame | Lookup, bundle: Bundle
) -> DataFrame:
    """Score matchups and add `status` and `missing_teams`. Matchups with unknown teams get null probabilities."""
    games = attach_snapshots(matchups, snapshot, "left")
    home_missing = F.col("home_form").isNull()
    away_missing = F.col("away_form").isNull()
    status = (
        F.when(home_missing & away_missing, "unknown_both")
        .when(home_missing, "unknown_home")
        .when(away_missing, "unknown_away")
        .otherwise(SCORED)
    )
    missing_teams = F.filter(
        F.array("home_team", "away_team"),
        lambda _, index: F.array(home_missing, away_missing)[index],
    )
    probs = {
        name: F.when(F.col("status") == SCORED, F.col(name))
        for name in ("p_raw", "p_home")
    }
    return _score_forms(
        games.withColumns({"status": status, "missing_teams": missing_teams}), bundle
    ).withColumns(probs)


def require_scored(unscored: DataFrame) -> None:
    """Raise a ValueError if any row has `missing_teams`, for callers that must not skip any game."""
    missing_teams = unscored.select(F.explode("missing_teams").alias("team")).distinct()
    teams = [
        str(row.team) for row in missing_teams.orderBy("team").take(_MAX_TEAMS_IN_ERROR)
    ]
    if teams:
        raise ValueError(f"the snapshot lacks teams, among them: {', '.join(teams)}")


def score_as_of(matchups: DataFrame, history: DataFrame, bundle: Bundle) -> DataFrame:
    """Score each request with a point-in-time join to `form.snapshot_history` as of its `requested_at`.

    The join is an equi-join on the team; the validity interval only filters that team's few versions.
    """
    versions = Lookup(history.drop("season").withColumnRenamed(FORM_MEANS, "form"))
    games = versions.attach_sides(matchups)
    requested_at = F.col("requested_at")
    for side in SIDES:
        is_expired = F.coalesce(F.col(f"{side}_valid_to") <= requested_at, F.lit(False))
        games = games.filter(
            (F.col(f"{side}_valid_from") <= requested_at) & ~is_expired
        )
        games = games.drop(f"{side}_valid_from", f"{side}_valid_to")
    return _score_forms(games, bundle)


def pick_winner(scored: DataFrame) -> DataFrame:
    """Add the predicted winner as `pick` and its win probability, in percent, as `win_pct`."""
    p_home = F.col("p_home")
    pick = F.when(predicts_home_win(p_home), F.col("home_team")).otherwise(
        F.col("away_team")
    )
    return scored.withColumns(
        {"pick": pick, "win_pct": to_percentage(F.greatest(p_home, 1 - p_home))}
    )


def to_percentage(prob: Column) -> Column:
    """Convert a probability to a percentage rounded to two decimals."""
    return F.round(100 * prob, 2)


def top_feature_effects(games: DataFrame, bundle: Bundle, top_n: int) -> DataFrame:
    """For each game with `features`, return the `top_n` features that change `p_home` most when set to zero.

    A positive `effect` favours the home team. Features are ranked within each row, so no shuffle
    is needed.
    """
    names = get_packed_names(games)
    models = bundle.linear_models()
    scored = games.withColumn(
        "log_odds", F.array(*[model.log_odds(names) for model in models])
    )
    log_odds = [F.col("log_odds")[i] for i in range(len(models))]
    weights = [
        F.lit([float(model.weights.get(name, 0)) for name in names]) for model in models
    ]

    def compute_effect(value: Column, index: Column) -> Column:
        ablated_log_odds = [
            logit - model_weights[index] * value
            for logit, model_weights in zip(log_odds, weights)
        ]
        return F.col("p_home") - bundle.prob_from_log_odds(ablated_log_odds)

    def build_entry(effect: Column, index: Column) -> Column:
        return F.struct(
            (-round_for_comparison(F.abs(effect))).alias("order"),
            F.lit(names)[index].alias("feature"),
            F.col(FEATURES_COL)[index].alias("input_value"),
            effect.alias("effect"),
        )

    entries = F.filter(
        F.transform(F.transform(FEATURES_COL, compute_effect), build_entry),
        lambda entry: entry["order"] < 0,
    )
    ranked = scored.withColumn("p_home", bundle.prob_from_log_odds(log_odds)).select(
        *games.drop(FEATURES_COL).columns,
        F.posexplode(F.slice(F.sort_array(entries), 1, top_n)).alias("place", "entry"),
    )
    return ranked.select(
        "*", (F.col("place") + 1).alias("effect_rank"), "entry.*"
    ).drop("place", "entry", "order")


def _score_forms(games: DataFrame, bundle: Bundle) -> DataFrame:
    return with_calibrated_prob(
        bundle, with_serving_features(games, bundle.inputs)
    ).drop(FEATURES_COL, "home_form", "away_form")
