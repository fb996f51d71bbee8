"""Check ratings and groups against brute-force references, and evaluate models on held-out data."""

import math
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapworks import schemas
from lapworks.catalogue import load_query_sql
from lapworks.errors import MissingInputError
from lapworks.gold.classification import compute_car_results
from lapworks.keys import LAP_KEYS, SESSION_KEYS
from lapworks.models import lap_times, pit_calls, points_finishes, queries
from lapworks.models.lap_styles import FEATURE_COLUMNS, cluster_laps
from lapworks.models.teammates import find_teammate_components
from lapworks.models.trap_speeds import MASK_CONDITION, estimate_straight_speeds
from lapworks.silver.cleaning import read_session_laps, session_laps
from lapworks.sources.inputs import read_input
from tests.builders import frame, lap, values
from tests.compare import assert_same_rows, connect, fetch


@pytest.fixture(
    params=[
        ("spark", "data_dir"),
        ("spark", "awkward_dir"),
        ("cramped_spark", "awkward_dir"),
    ],
    ids="-".join,
)
def setting(request):
    """Return a SparkSession and input directory. `cramped_spark` forces large-series code paths."""
    return tuple(map(request.getfixturevalue, request.param))


def rows_of(input_dir, query_name):
    return fetch(connect(input_dir), load_query_sql(query_name)).to_pylist()


def get_named_starters(input_dir):
    cars = rows_of(input_dir, "session_classification")
    return [car for car in cars if car["has_laps"] and car["driver"] is not None]


def assert_rows(actual, expected):
    assert_same_rows(
        actual, pa.table(list(map(list, zip(*expected))), names=actual.columns)
    )


def test_ratings_match_sequential_elo_reference(setting):
    races = defaultdict(dict)
    for car in sorted(
        get_named_starters(setting[1]), key=lambda car: car["driver_number"]
    ):
        if car["session_type"] == "R":
            race = races[car["series_id"], car["season"], car["round_number"]]
            place = math.inf if car["place"] is None else car["place"]
            race.setdefault((car["series_id"], car["driver"]), place)

    history = defaultdict(lambda: [1500.0])
    for places in (races[key] for key in sorted(races) if len(races[key]) > 1):
        prior_ratings = {driver_key: history[driver_key][-1] for driver_key in places}
        for driver_key, place in places.items():
            opponents = [other for other in places if other != driver_key]
            score = fmean(
                (places[o] > place) + (places[o] == place) / 2 for o in opponents
            )
            expected = 1 / (
                1
                + 10
                ** (
                    (
                        fmean(prior_ratings[o] for o in opponents)
                        - prior_ratings[driver_key]
                    )
                    / 400
                )
            )
            history[driver_key].append(
                prior_ratings[driver_key] + 32 * (score - expected)
            )
    assert_rows(
        queries.driver_ratings(*setting),
        [
            (*driver_key, len(ratings) - 1, ratings[-1], max(ratings[1:]))
            for driver_key, ratings in history.items()
        ],
    )


def test_pace_effects_match_ten_backfitting_iterations(setting):
    laps_pdf = pd.DataFrame(rows_of(setting[1], "session_silver"))
    laps_pdf = laps_pdf.query("is_clean & session_type == 'R'")
    race_keys = ["series_id", "season", "round_number"]
    driver_keys = ["series_id", "driver"]
    log_time = np.log(laps_pdf.groupby([*race_keys, "driver"]).lap_time.min() / 1e9)
    effect = 0 * log_time
    for _ in range(10):
        residuals = (
            log_time - (log_time - effect).groupby(race_keys).transform("mean")
        ).groupby(driver_keys)
        effect = residuals.transform("sum") / (residuals.transform("count") + 1)
    expected = [
        (*key, len(group), math.exp(group.iloc[0]))
        for key, group in effect.groupby(driver_keys)
    ]
    assert_rows(queries.driver_pace_effects(*setting), expected)


def test_teammate_groups_match_all_pairs_shortest_paths(setting):
    teams_by_driver = defaultdict(set)
    for car in get_named_starters(setting[1]):
        team_keys = (
            {(car["series_id"], car["season"], car["team"])}
            if car["team"] is not None
            else ()
        )
        teams_by_driver[car["series_id"], car["driver"]].update(team_keys)
    drivers = sorted(teams_by_driver)
    hops = np.where(np.eye(len(drivers)), 0, np.inf)
    for i, j in combinations(range(len(drivers)), 2):
        if teams_by_driver[drivers[i]] & teams_by_driver[drivers[j]]:
            hops[i, j] = hops[j, i] = 1
    for k in range(len(drivers)):
        hops = np.minimum(hops, hops[:, [k]] + hops[[k], :])
    components = [np.flatnonzero(np.isfinite(row)) for row in hops]
    assert_rows(
        queries.teammate_groups(*setting),
        [
            (
                *driver_key,
                drivers[component[0]][1],
                len(component),
                int(row[component[0]]),
            )
            for driver_key, component, row in zip(drivers, components, hops)
        ],
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_teammate_chain_forms_one_connected_component(request, session):
    chain = "FAEBDC"
    rows = [
        (1, 2020 + n, "Red", driver) for n in range(5) for driver in chain[n : n + 2]
    ]
    rows += [(1, 2020, None, "X"), (1, 2020, None, "Y"), (2, 2020, "Red", "B")]
    schema = "series_id bigint, season int, team string, driver string"
    components_df = find_teammate_components(
        request.getfixturevalue(session).createDataFrame(rows, schema)
    )
    expected_chain = [
        (1, driver, "A", 6, abs(index - 1)) for index, driver in enumerate(chain)
    ]
    assert_rows(
        components_df,
        [
            *expected_chain,
            (1, "X", "X", 1, 0),
            (1, "Y", "Y", 1, 0),
            (2, "B", "B", 1, 0),
        ],
    )


def compute_roc_auc(labels, probabilities):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    rank_sum = probabilities.rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_lap_time_model_beats_running_mean_baseline(spark, data_dir):
    predictions_pdf = queries.lap_time_model(spark, data_dir).toArrow().to_pandas()
    assert len(predictions_pdf) >= 1000
    mae = (
        predictions_pdf[["predicted_s", "baseline_s"]]
        .sub(predictions_pdf.actual_s, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_s <= 0.8 * mae.baseline_s


def test_pit_stop_model_meets_auc_threshold(spark, data_dir):
    predictions_pdf = queries.pit_stop_model(spark, data_dir).toArrow().to_pandas()
    assert compute_roc_auc(predictions_pdf.pitted, predictions_pdf.probability) >= 0.75


def test_points_finish_model_meets_auc_threshold(spark, data_dir):
    predictions_pdf = queries.points_finish_model(spark, data_dir).toArrow().to_pandas()
    assert compute_roc_auc(predictions_pdf.scored, predictions_pdf.probability) >= 0.8


def test_imputed_speeds_beat_session_mean_baseline(spark, data_dir):
    unmasked_df = read_session_laps(spark, data_dir).where(f"NOT {MASK_CONDITION}")
    means_df = unmasked_df.groupBy(*SESSION_KEYS).agg(
        F.avg("speed_st").alias("mean_speed")
    )
    imputed_df = queries.impute_trap_speed(spark, data_dir).join(means_df, SESSION_KEYS)
    mae_ratio_expr = (
        "avg(abs(estimated_speed - actual_speed)) / avg(abs(mean_speed - actual_speed))"
    )
    assert values(imputed_df, mae_ratio_expr)[0] <= 0.25


@pytest.mark.parametrize(
    ("query", "known", "estimate", "lowest", "highest"),
    [
        (queries.lap_time_model, "held_out_racing_laps", "predicted_s", 1e-9, 1e9),
        (queries.pit_stop_model, "held_out_race_laps", "probability", 0, 1),
        (queries.points_finish_model, "held_out_starters", "probability", 0, 1),
        (queries.impute_trap_speed, "laps_to_estimate", "estimated_speed", 1, 600),
    ],
)
def test_edge_case_predictions_are_complete_and_independent_of_partitioning(
    spark, cramped_spark, awkward_dir, query, known, estimate, lowest, highest
):
    predictions = query(spark, awkward_dir).toArrow()
    assert_same_rows(
        predictions.drop_columns(estimate),
        fetch(connect(awkward_dir), load_query_sql(known)),
    )
    assert all(
        lowest <= value <= highest for value in predictions[estimate].to_pylist()
    )
    assert_same_rows(query(cramped_spark, awkward_dir), predictions)


def features(task, examples_df):
    feature_exprs = (
        f"{sql} AS feature_{index}" for index, sql in enumerate(task.MODEL.features)
    )
    return examples_df.selectExpr(
        "series_id", "season", "round_number", "driver_number", *feature_exprs
    )


@pytest.mark.parametrize("task", [lap_times, pit_calls])
def test_lap_features_have_no_leakage_from_current_or_later_laps(
    spark, awkward_dir, task
):
    laps_df = read_session_laps(spark, awkward_dir)
    perturbations = {
        "lap_time": "lap_time + 7",
        "pit_in_time": "5",
        "track_status": "4",
    }
    perturbed_df = laps_df.where("lap_number <= 5").withColumns(
        {
            name: F.expr(f"if(lap_number = 5, {sql}, {name})")
            for name, sql in perturbations.items()
        }
    )
    expected_df, actual_df = (
        task.examples(df).where("lap_number = 5") for df in (laps_df, perturbed_df)
    )
    assert_same_rows(features(task, expected_df), features(task, actual_df))


def test_starter_features_have_no_leakage_from_current_or_later_races(
    spark, awkward_dir
):
    results_df = compute_car_results(read_session_laps(spark, awkward_dir))
    official_results_df = read_input(spark, awkward_dir, "session_results")
    perturbed_df = results_df.where("round_number <= 2").withColumns(
        {
            name: F.expr(f"if(round_number = 2, 1, {name})")
            for name in ("place", "points")
        }
    )
    expected_df, actual_df = (
        points_finishes.examples(df, official_results_df).where("round_number = 2")
        for df in (results_df, perturbed_df)
    )
    assert_same_rows(
        features(points_finishes, expected_df), features(points_finishes, actual_df)
    )


def test_held_out_rounds_are_excluded_from_training(spark, tmp_path):
    laps_df = session_laps(frame(spark, schemas.BRONZE_LAPS, [lap(round_number=6)]))
    with pytest.raises(MissingInputError, match="training"):
        pit_calls.MODEL.fit(pit_calls.examples(laps_df), str(tmp_path / "model"))


def test_masked_speeds_do_not_leak_into_estimates(spark, awkward_dir):
    laps_df = read_session_laps(spark, awkward_dir)
    perturbed_df = laps_df.withColumn(
        "speed_st", F.expr(f"if({MASK_CONDITION}, speed_st + 50, speed_st)")
    )
    expected_df, actual_df = (
        estimate_straight_speeds(df).drop("actual_speed")
        for df in (laps_df, perturbed_df)
    )
    assert_same_rows(expected_df, actual_df)


def test_session_without_speeds_is_imputed_from_other_sessions(spark):
    laps_df = frame(
        spark, schemas.BRONZE_LAPS, [lap(speed_st=300), lap(round_number=2)]
    )
    assert values(
        estimate_straight_speeds(session_laps(laps_df)), "estimated_speed"
    ) == [300]


def test_style_clusters_are_compact_and_deterministic(spark, cramped_spark, data_dir):
    clustered = queries.lap_style_clusters(spark, data_dir).toArrow()
    expected = fetch(connect(data_dir), load_query_sql("well_sampled_laps"))
    assert_same_rows(clustered.drop_columns("style_id"), expected)
    assert_same_rows(queries.lap_style_clusters(cramped_spark, data_dir), clustered)

    labels = clustered["style_id"].to_numpy()
    feature_matrix = clustered.select(FEATURE_COLUMNS).to_pandas().to_numpy()
    scaled_features = (
        feature_matrix - feature_matrix.mean(axis=0)
    ) / feature_matrix.std(axis=0)
    centroids = np.array(
        [scaled_features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= (scaled_features**2).sum() / 2
    )


@pytest.mark.parametrize("speeds", [[], [100], [100] * 300 + [101, 150, 900]], ids=len)
def test_clustering_handles_few_distinct_laps(spark, speeds):
    schema = schemas.select_fields(schemas.SESSION_LAPS, LAP_KEYS) | dict.fromkeys(
        FEATURE_COLUMNS, "double"
    )
    constant_fields = {
        "full_throttle_share": 0.1,
        "brake_share": 0.3,
        "sample_count": 20,
    }
    rows = [
        {"lap_number": n, "mean_speed": speed, **constant_fields}
        for n, speed in enumerate(speeds)
    ]
    clustered_df = cluster_laps(frame(spark, schema | {"sample_count": "bigint"}, rows))
    assignments = sorted(set(values(clustered_df, "style_id", "mean_speed")))
    assert assignments == list(enumerate(sorted(set(speeds))))
