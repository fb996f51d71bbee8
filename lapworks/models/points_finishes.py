"""Pre-race prediction of which starters will score points, from qualifying and prior form."""

from pyspark.sql import DataFrame

from lapworks.analysis.official import get_qualifying_positions
from lapworks.functions.clauses import PRECEDING_ROWS_FRAME, over
from lapworks.functions.racing import IS_RACE, RACE_POINTS
from lapworks.keys import ENTRANT_KEYS, ROUND_KEYS
from lapworks.models.fitting import LinearModel, clip
from lapworks.operators.joins import with_group_aggregates

_SCORING_PLACES = len(RACE_POINTS)


def _places_from_points_cutoff(place: str) -> str:
    """Return SQL for the log ratio of a position to the points cutoff, negative within the points."""
    return f"ln({clip(place, 3, 60)} / {_SCORING_PLACES + 0.5})"


MODEL = LinearModel(
    family="binomial",
    label="scored",
    features=[
        _places_from_points_cutoff("qualifying_place"),
        _places_from_points_cutoff("usual_place"),
        _places_from_points_cutoff("starters"),
        "qualifying_place IS NULL",
        f"int(qualifying_place IS NULL) * {_places_from_points_cutoff('usual_place')}",
        f"int(coalesce(qualifying_place, usual_place) IS NULL) * {_places_from_points_cutoff('starters')}",
        "scoring_form",
    ],
    regularisation=1e-3,
)


def examples(results: DataFrame, official_results: DataFrame) -> DataFrame:
    """Build a labelled example per starter from qualifying, field size and season-to-date form."""
    prior_rounds_window = over(ENTRANT_KEYS, ["round_number"], PRECEDING_ROWS_FRAME)
    race_starts = (
        results.filter(IS_RACE)
        .join(
            get_qualifying_positions(official_results),
            [*ROUND_KEYS, "driver_number"],
            "left",
        )
        .selectExpr(
            *ROUND_KEYS,
            "driver_number",
            "qualifying_place",
            "points > 0 AS scored",
            f"avg(place) {prior_rounds_window} AS usual_place",
            f"sum(if(points > 0, 1, -1)) {prior_rounds_window} / (count(*) {prior_rounds_window} + 1) AS scoring_form",
        )
    )
    return with_group_aggregates(race_starts, ROUND_KEYS, starters="count(*)")


def predict(df: DataFrame, model_path: str) -> DataFrame:
    """Predict each example's probability of a points finish using the saved model."""
    return MODEL.score(df, model_path).selectExpr(
        *ROUND_KEYS,
        "driver_number",
        "qualifying_place",
        "scored",
        "prediction AS probability",
    )
