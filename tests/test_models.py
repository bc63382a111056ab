"""Tests for model performance on held-out data and for target leakage."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from rinkledger.models.eu_sales import estimate_eu_sales
from rinkledger.models.game_forecast import compute_matchup_features, forecast_games
from rinkledger.models.goal_chances import expected_goals
from rinkledger.models.logistic import fit_logistic
from rinkledger.plans import learning
from rinkledger.plans.catalog import JOBS
from rinkledger.sources.parquet import read_table
from tests.support import (
    assert_same_table,
    make_df,
    make_game_shots,
    collect_sorted_rows,
    run_sql,
)

SCORED_ROWS_SQL = {
    "expected_goals": """
        SELECT DISTINCT shotID, season, event = 'GOAL' AS is_goal, season >= 2022 AS held_out
        FROM shots WHERE team IN ('HOME', 'AWAY') AND event IN ('SHOT', 'MISS', 'GOAL')""",
    "in_game_win_probability": """
        SELECT DISTINCT shotID, season, game_id, time, homeTeamGoals - awayTeamGoals AS home_lead, homeTeamWon,
            season >= 2022 AS held_out
        FROM shots WHERE time IS NOT NULL AND home_lead IS NOT NULL AND homeTeamWon IN (0, 1)""",
    "game_outcome_forecast": """
        SELECT season, game_id, homeTeamCode, awayTeamCode,
            count(*) FILTER (event = 'GOAL' AND team = 'HOME') > count(*) FILTER (event = 'GOAL' AND team = 'AWAY')
                AS home_won,
            season >= 2022 AS held_out
        FROM shots WHERE isPlayOffGame = 0 GROUP BY ALL""",
    "eu_sales_imputation": """
        SELECT Name, Platform, Publisher, Year, EU_Sales,
            CASE WHEN isfinite(EU_Sales) THEN if(Year >= 2010, 'held_out', 'train') ELSE 'missing' END AS role
        FROM game_sales""",
}


def mean_squared_error(predicted, actual):
    return ((predicted - actual.astype(float)) ** 2).mean()


@pytest.mark.parametrize("job", SCORED_ROWS_SQL)
def test_predictions_on_dirty_data_are_complete_and_in_range(
    spark, rough_dir, as_if_large, job
):
    result = JOBS[job](spark, rough_dir).toArrow()
    predictions = result.columns[-1].to_numpy()
    assert_same_table(
        result.drop_columns(result.column_names[-1]),
        run_sql(SCORED_ROWS_SQL[job], rough_dir),
    )
    assert np.isfinite(predictions).all() and predictions.min() >= 0
    assert job == "eu_sales_imputation" or predictions.max() <= 1


def test_logistic_regression_recovers_known_odds(spark):
    train_df = spark.range(200_000).selectExpr(
        "id % 2 = 0 AS flag", "id % 100 < if(id % 2 = 0, 80, 20) AS outcome"
    )
    model = fit_logistic(
        train_df, {"flag": col("flag"), "constant": lit(3)}, col("outcome")
    )
    assert model.intercept == pytest.approx(np.log(1 / 4), abs=0.01)
    assert model.weights == pytest.approx({"flag": np.log(16)}, abs=0.01)


@pytest.mark.parametrize("outcome", ["true", "false", "id > 4"])
def test_logistic_regression_does_not_saturate_on_single_class_or_separable_data(
    spark, outcome
):
    train_df = spark.range(10)
    model = fit_logistic(train_df, {"id": col("id"), "twin": col("id")}, expr(outcome))
    assert all(
        0 < probability < 1
        for (probability,) in collect_sorted_rows(train_df.select(model.probability()))
    )


def test_expected_goals_auc_and_calibration_on_held_out_season(spark, sample_dir):
    shots_pdf = learning.expected_goals(spark, sample_dir).where("held_out").toPandas()
    goal_count = shots_pdf.is_goal.sum()
    ranks = shots_pdf.goal_probability.rank()
    roc_auc = (ranks[shots_pdf.is_goal].mean() - (goal_count + 1) / 2) / (
        len(shots_pdf) - goal_count
    )
    assert goal_count >= 500 and roc_auc >= 0.7
    assert shots_pdf.goal_probability.sum() == pytest.approx(goal_count, rel=0.1)


def test_expected_goals_have_no_leakage_from_own_outcome_or_later_shots(
    spark, sample_dir
):
    shots_df = read_table(spark, sample_dir, "shots")
    goals_df = shots_df.where(
        "season = 2022 AND event = 'GOAL' AND team = 'HOME' AND time BETWEEN 600 AND 3000"
    )
    target_shot = goals_df.orderBy("shotID").first()
    is_target_shot = col("shotID") == target_shot.shotID
    should_mask = (col("season") == 2022) & (
        is_target_shot | (col("time") > target_shot.time)
    )
    masked_df = shots_df.withColumns(
        {
            "event": when(should_mask, "MISS").otherwise(col("event")),
            "homeTeamWon": lit(0),
        }
    )
    before, after = (
        expected_goals(df).where(is_target_shot).first() for df in (shots_df, masked_df)
    )
    assert before.is_goal and not after.is_goal
    assert after.goal_probability == pytest.approx(before.goal_probability, rel=1e-9)


def test_win_probability_beats_base_rate(spark, sample_dir):
    predictions_pdf = learning.in_game_win_probability(spark, sample_dir).toPandas()
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    base_rate = predictions_pdf[~predictions_pdf.held_out].homeTeamWon.mean()
    mse = mean_squared_error(
        held_out_pdf.home_win_probability, held_out_pdf.homeTeamWon
    )
    assert len(held_out_pdf) >= 5000 and mse <= 0.85 * mean_squared_error(
        base_rate, held_out_pdf.homeTeamWon
    )


def test_forecast_beats_home_win_rate_baseline(spark, large_sample_dir):
    games_pdf = learning.game_outcome_forecast(spark, large_sample_dir).toPandas()
    held_out_pdf = games_pdf[games_pdf.held_out]
    base_rate = games_pdf[~games_pdf.held_out].home_won.mean()
    mse = mean_squared_error(held_out_pdf.home_win_probability, held_out_pdf.home_won)
    assert len(held_out_pdf) >= 1000 and mse < mean_squared_error(
        base_rate, held_out_pdf.home_won
    )


def test_forecast_has_no_leakage_from_games_with_same_or_later_id(spark, rough_dir):
    shots_df = read_table(spark, rough_dir, "shots").withColumn(
        "game_id", expr("game_id DIV 10")
    )
    should_mask = expr("season = 2022 AND game_id >= 2042")
    masked_df = shots_df.withColumn(
        "team", when(should_mask, "AWAY").otherwise(col("team"))
    )
    before_df, after_df = (
        forecast_games(df).where("game_id <= 2042").drop("home_won")
        for df in (shots_df, masked_df)
    )
    assert_same_table(after_df.toArrow(), before_df.toArrow())


def test_forecast_features_include_game_from_eleven_seasons_ago(spark):
    shots_df = make_df(
        spark,
        "shots",
        make_game_shots(1, "AAA", "CCC", [1, 2, 3], season=2011)
        + make_game_shots(1, "AAA", "BBB"),
    )
    [(goal_edge,)] = collect_sorted_rows(
        compute_matchup_features(shots_df).where("season = 2022"), "goal_edge"
    )
    assert goal_edge == pytest.approx(3 * 0.6**11 / (15 + 0.6**11))


def test_eu_estimates_beat_median_baseline(spark, sample_dir):
    sales_pdf = learning.eu_sales_imputation(spark, sample_dir).toPandas()
    held_out_pdf = sales_pdf[sales_pdf.role == "held_out"]
    median = sales_pdf[sales_pdf.role == "train"].EU_Sales.median()
    mae = (held_out_pdf.eu_estimate - held_out_pdf.EU_Sales).abs().mean()
    assert (
        len(held_out_pdf) >= 500
        and mae <= 0.7 * (held_out_pdf.EU_Sales - median).abs().mean()
    )


def test_eu_estimates_have_no_leakage_from_held_out_or_global_sales(spark, rough_dir):
    sales_df = read_table(spark, rough_dir, "game_sales")
    masked_df = sales_df.withColumns(
        {"EU_Sales": expr("if(Year >= 2010, 99, EU_Sales)"), "Global_Sales": lit(7.0)}
    )
    before, after = (
        estimate_eu_sales(df).select("eu_estimate").toArrow()
        for df in (sales_df, masked_df)
    )
    assert_same_table(after, before)


@pytest.mark.parametrize(("known", "estimate"), [([], 0.0), ([0.25, 0.25], 0.25)])
def test_eu_estimates_with_empty_or_constant_training_data(spark, known, estimate):
    sales_df = make_df(
        spark, "game_sales", [{"EU_Sales": value} for value in [None, *known]]
    )
    assert estimate_eu_sales(sales_df).where(
        "role = 'missing'"
    ).first().eu_estimate == pytest.approx(estimate)


def test_team_expected_goals_match_sum_over_shots(spark, rough_dir):
    goal_probabilities = dict(
        collect_sorted_rows(
            learning.expected_goals(spark, rough_dir), "shotID", "goal_probability"
        )
    )
    totals = defaultdict(lambda: np.zeros(4))
    for shot in read_table(spark, rough_dir, "shots").distinct().collect():
        if shot.shotID in goal_probabilities:
            teams = (shot.homeTeamCode, shot.awayTeamCode)
            shooting_team, defending_team = (
                teams if shot.team == "HOME" else reversed(teams)
            )
            totals[shot.season, shooting_team][:2] += (
                shot.event == "GOAL",
                goal_probabilities[shot.shotID],
            )
            totals[shot.season, defending_team][2:] += (
                shot.event == "GOAL",
                goal_probabilities[shot.shotID],
            )
    rows = collect_sorted_rows(learning.team_expected_goals(spark, rough_dir))
    assert [row[:2] for row in rows] == sorted(totals)
    for row in rows:
        goals_for, xg_for, goals_against, xg_against = totals[row[:2]]
        assert row[2:] == pytest.approx(
            (
                goals_for,
                xg_for,
                goals_against,
                xg_against,
                goals_for - xg_for,
                xg_against - goals_against,
            )
        )


def test_scorecard_matches_errors_computed_from_predictions(spark, rough_dir):
    columns = ("model", "held_out_rows", "model_error", "baseline_error")
    scorecard = {
        model: metrics
        for model, *metrics in collect_sorted_rows(
            learning.model_scorecard(spark, rough_dir), *columns
        )
    }
    assert set(scorecard) == set(SCORED_ROWS_SQL)

    games_pdf = learning.game_outcome_forecast(spark, rough_dir).toPandas()
    held_out_pdf, baseline = (
        games_pdf[games_pdf.held_out],
        games_pdf[~games_pdf.held_out].home_won.mean(),
    )
    errors = [
        mean_squared_error(probability, held_out_pdf.home_won)
        for probability in (held_out_pdf.home_win_probability, baseline)
    ]
    assert scorecard["game_outcome_forecast"] == pytest.approx(
        [len(held_out_pdf), *errors]
    )

    sales_pdf = learning.eu_sales_imputation(spark, rough_dir).toPandas()
    held_out_pdf, baseline = sales_pdf[sales_pdf.role == "held_out"], sales_pdf[
        sales_pdf.role == "train"
    ].EU_Sales.quantile(0.5, "lower")
    errors = [
        (held_out_pdf.EU_Sales - estimate).abs().mean()
        for estimate in (held_out_pdf.eu_estimate, baseline)
    ]
    assert scorecard["eu_sales_imputation"] == pytest.approx(
        [len(held_out_pdf), *errors]
    )
