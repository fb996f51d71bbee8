"""Cluster racing laps into styles by speed, throttle and brake use."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import all_present
from lapworks.functions.numbers import finite_or_null
from lapworks.keys import LAP_KEYS
from lapworks.workspace import checkpoint

FEATURE_COLUMNS = ("mean_speed", "full_throttle_share", "brake_share")
MIN_SAMPLES = 20
_LAPS_PER_TASK = 10_000


def cluster_laps(summaries: DataFrame, num_styles: int = 4) -> DataFrame:
    """Assign a k-means `style_id` to each lap summary with enough samples; 0 is the slowest."""
    laps = checkpoint(
        summaries.filter(
            f"sample_count >= {MIN_SAMPLES} AND {all_present(FEATURE_COLUMNS)}"
        ).selectExpr(*LAP_KEYS, *FEATURE_COLUMNS)
    )
    feature_exprs = [finite_or_null(column) for column in FEATURE_COLUMNS]
    stats_exprs = (
        f"struct(avg({expr}), round(stddev_pop({expr}), 12))" for expr in feature_exprs
    )
    num_laps, *feature_stats = laps.selectExpr("count(*)", *stats_exprs).first()
    if num_laps == 0:
        return laps.selectExpr("*", "int(NULL) AS style_id")

    standardised = ", ".join(
        f"coalesce(round(({expr} - {mean!r}D) / {stddev!r}D, 8), 0)" if stddev else "0D"
        for expr, (mean, stddev) in zip(feature_exprs, feature_stats)
    )
    # Seeded initialisation samples by position, so partitions and order must depend only on the data.
    points = (
        laps.repartition(1 + num_laps // _LAPS_PER_TASK, *LAP_KEYS)
        .sortWithinPartitions(*LAP_KEYS)
        .withColumn("features", array_to_vector(F.expr(f"array({standardised})")))
    )
    model = KMeans(
        k=num_styles, seed=1, initSteps=3, maxIter=100, tol=1e-3, solver="row"
    ).fit(points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_to_style = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(points).select(
        *LAP_KEYS,
        *FEATURE_COLUMNS,
        cluster_to_style[F.col("prediction")].alias("style_id"),
    )
