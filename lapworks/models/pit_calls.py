"""Predict, at the start of a race lap, whether the car will pit at the end of that lap."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import PRECEDING_ROWS_FRAME, aliased_exprs, over
from lapworks.functions.racing import IS_RACE, UNDER_CAUTION
from lapworks.keys import CAR_KEYS, LAP_KEYS, ROUND_KEYS
from lapworks.models.fitting import COMPOUNDS, LinearModel, clip
from lapworks.operators.joins import null_safe_join
from lapworks.workspace import checkpoint

_LOG_TYRE_LIFE = f"ln({clip('tyre_life', 1, 100)})"
_LOG_LAP_NUMBER = f"ln({clip('lap_number', 1, 100)})"
_LOG_RUN_LENGTH = f"ln({clip('run_length', 1, 100)})"
_IS_FIRST_STINT = "int(stint <= 1)"

MODEL = LinearModel(
    family="binomial",
    label="pitted",
    features=[
        *(
            term
            for expr in (_LOG_TYRE_LIFE, _LOG_LAP_NUMBER, _LOG_RUN_LENGTH)
            for term in (expr, f"pow({expr}, 2)")
        ),
        *(f"run_length = {laps}" for laps in (1, 2, 3)),
        *(f"tyre_compound = '{name}'" for name in COMPOUNDS),
        *(f"int(tyre_compound = '{name}') * {_LOG_TYRE_LIFE}" for name in COMPOUNDS),
        "stint = 2",
        "stint > 2",
        "fresh_tyre",
        "after_caution",
        f"{_IS_FIRST_STINT} * {_LOG_LAP_NUMBER}",
        "field_stops = 0",
        f"int(field_stops = 0) * {_LOG_LAP_NUMBER}",
        "sqrt(field_stops)",
        f"{_IS_FIRST_STINT} * sqrt(field_stops)",
        "sqrt(field_pitting)",
    ],
    regularisation=1e-4,
)


def examples(laps: DataFrame) -> DataFrame:
    """Build one example per race lap, with tyre state and prior-lap features for car and field."""
    last_stop_lap = f"max(if(pitted, lap_number, NULL)) {over(CAR_KEYS, ['lap_number'], PRECEDING_ROWS_FRAME)}"
    car_features = checkpoint(
        laps.filter(IS_RACE)
        .selectExpr("*", "pit_in_time IS NOT NULL AS pitted")
        .selectExpr(
            *LAP_KEYS,
            "pitted",
            "stint",
            "tyre_compound",
            "tyre_life",
            "fresh_tyre",
            f"lap_number - coalesce({last_stop_lap}, 0) AS run_length",
            f"lag({UNDER_CAUTION}) {over(CAR_KEYS, ['lap_number'])} AS after_caution",
        )
    )
    recent_laps_window = over(
        ROUND_KEYS, ["lap_number"], "ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING"
    )
    field_features = (
        car_features.groupBy(*ROUND_KEYS, "lap_number")
        .agg(*aliased_exprs(share="avg(int(pitted))"))
        .selectExpr(
            *ROUND_KEYS,
            "lap_number",
            f"coalesce(sum(share) {over(ROUND_KEYS, ['lap_number'], PRECEDING_ROWS_FRAME)}, 0) AS field_stops",
            f"avg(share) {recent_laps_window} AS field_pitting",
        )
    )
    return null_safe_join(car_features, field_features, [*ROUND_KEYS, "lap_number"])


def predict(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's pit stop probability for each example."""
    return MODEL.score(examples_df, model_path).selectExpr(
        *ROUND_KEYS,
        "driver_number",
        "lap_number",
        "pitted",
        "prediction AS probability",
    )
