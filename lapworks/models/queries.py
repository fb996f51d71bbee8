"""Entry points that run the ratings and models on a directory of input tables."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lapworks.gold.classification import compute_car_results
from lapworks.models import lap_times, pit_calls, points_finishes
from lapworks.models.fitting import HOLDOUT_CONDITION
from lapworks.models.lap_styles import cluster_laps
from lapworks.models.pace_effects import fit_pace_factors
from lapworks.models.ratings import rate_drivers
from lapworks.models.teammates import find_teammate_components
from lapworks.models.trap_speeds import estimate_straight_speeds
from lapworks.silver.cleaning import read_session_laps
from lapworks.sources.inputs import read_input
from lapworks.telemetry.traces import summarise_laps
from lapworks.workspace import checkpoint, create_scratch_folder


def _predict_holdout(model_module: ModuleType, examples: DataFrame) -> DataFrame:
    examples = checkpoint(examples)
    model_path = f"{create_scratch_folder(examples.sparkSession)}/model"
    model_module.MODEL.fit(examples, model_path)
    return model_module.predict(examples.filter(HOLDOUT_CONDITION), model_path)


def driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo-style driver ratings, in which beating a strong field counts for more."""
    return rate_drivers(compute_car_results(read_session_laps(spark, data_dir)))


def driver_pace_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver pace on a common scale across races, controlling for race conditions."""
    return fit_pace_factors(read_session_laps(spark, data_dir))


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teammate graph's connected components and each driver's hop count from the root."""
    return find_teammate_components(
        compute_car_results(read_session_laps(spark, data_dir))
    )


def lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of the next racing lap's time, and score the held-out races."""
    return _predict_holdout(
        lap_times, lap_times.examples(read_session_laps(spark, data_dir))
    )


def pit_stop_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of whether a car pits on a lap, and score the held-out races."""
    return _predict_holdout(
        pit_calls, pit_calls.examples(read_session_laps(spark, data_dir))
    )


def points_finish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of which starters finish in the points, and score the held-out races."""
    results = compute_car_results(read_session_laps(spark, data_dir))
    official_results = read_input(spark, data_dir, "session_results")
    return _predict_holdout(
        points_finishes, points_finishes.examples(results, official_results)
    )


def impute_trap_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing straight-line speeds, plus the 10% of known speeds masked for evaluation."""
    return estimate_straight_speeds(read_session_laps(spark, data_dir))


def lap_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean laps to four clusters using k-means on speed and pedal use."""
    laps = read_session_laps(spark, data_dir).filter("is_clean")
    return cluster_laps(
        summarise_laps(laps, read_input(spark, data_dir, "car_samples"))
    )
