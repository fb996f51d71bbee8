"""Predict a car's next race lap time from its previous laps and tyre state."""

from pyspark.sql import DataFrame

from lapworks.functions.clauses import PRECEDING_ROWS_FRAME, over
from lapworks.functions.numbers import nanos_to_seconds
from lapworks.functions.racing import IS_RACE
from lapworks.keys import CAR_KEYS, LAP_KEYS, ROUND_KEYS
from lapworks.models.fitting import COMPOUNDS, LinearModel, clip

# Sources of lap-to-lap variation: fuel burn, compound, and per-compound tyre wear.
_CONDITION_FEATURES = {
    "fuel": "lap_number",
    "wear": "tyre_life",
    **{name.lower(): f"int(tyre_compound = '{name}')" for name in COMPOUNDS},
    **{
        f"{name.lower()}_wear": f"int(tyre_compound = '{name}') * tyre_life"
        for name in COMPOUNDS
    },
}
# Incidents cannot be predicted, so deviations are clipped to this percentage.
_MAX_DEVIATION_PCT = 2


def _pct_deviation_from_baseline(time_s: str) -> str:
    return clip(
        f"100 * ln({time_s} / usual_s)", -_MAX_DEVIATION_PCT, _MAX_DEVIATION_PCT
    )


MODEL = LinearModel(
    family="gaussian",
    label=_pct_deviation_from_baseline("actual_s"),
    features=[
        *(
            _pct_deviation_from_baseline(time_s)
            for time_s in ("baseline_s", "last_s", "best_s", "stint_s")
        ),
        *(clip(f"{name}_change", -100, 100) for name in _CONDITION_FEATURES),
    ],
    regularisation=1e-4,
)


def examples(laps: DataFrame) -> DataFrame:
    """Build examples from a car's clean race laps after the first, with features as of lap start."""
    prior_laps_window = over(CAR_KEYS, ["lap_number"], PRECEDING_ROWS_FRAME)
    return (
        laps.filter(f"{IS_RACE} AND is_clean")
        .selectExpr("*", f"{nanos_to_seconds('lap_time')} AS actual_s")
        .selectExpr(
            *LAP_KEYS,
            "actual_s",
            f"avg(actual_s) {prior_laps_window} AS baseline_s",
            f"percentile(actual_s, 0.5) {prior_laps_window} AS usual_s",
            f"last(actual_s) {prior_laps_window} AS last_s",
            f"min(actual_s) {prior_laps_window} AS best_s",
            f"avg(actual_s) {over([*CAR_KEYS, 'stint'], ['lap_number'], PRECEDING_ROWS_FRAME)} AS stint_s",
            *(
                f"{expr} - avg({expr}) {prior_laps_window} AS {name}_change"
                for name, expr in _CONDITION_FEATURES.items()
            ),
        )
        .filter("baseline_s IS NOT NULL")
    )


def predict(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's predicted lap times, with the actual times and the mean baseline."""
    deviation_pct = clip("prediction", -2 * _MAX_DEVIATION_PCT, 2 * _MAX_DEVIATION_PCT)
    return MODEL.score(examples_df, model_path).selectExpr(
        *ROUND_KEYS,
        "driver_number",
        "lap_number",
        "actual_s",
        "baseline_s",
        f"usual_s * exp({deviation_pct} / 100) AS predicted_s",
    )
