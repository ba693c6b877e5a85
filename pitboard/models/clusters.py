"""K-means clustering of driver careers."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.models.linear import to_feature_vector
from pitboard.plans.careers import finish_count_aggs
from pitboard.plans.championship import Championship
from pitboard.sources.workspace import materialize_with_metrics, pin

_FEATURE_EXPRS = ("win_rate", "podium_rate", "unclassified_rate", "ln(entries)")
# A feature with a standard deviation below this is constant up to rounding error.
_MIN_SPREAD = 1e-12


def driver_career_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 5,
    min_entries: int = 10,
    seed: int = 1,
    starts: int = 3,
) -> DataFrame:
    """Cluster drivers with at least ``min_entries`` entries by win, podium and unclassified rates and experience.

    Runs k-means on these four features, standardised so that they carry equal weight. A single run can
    converge to a poor local optimum, so the lowest-cost model from ``starts`` initialisations is used.
    """
    entries = Championship.read(spark, data_dir).entries()
    careers = (
        entries.groupBy("driver_id")
        .agg(F.expr("count(*) AS entries"), *finish_count_aggs())
        .selectExpr(
            "driver_id",
            "entries",
            "wins / entries AS win_rate",
            "podiums / entries AS podium_rate",
            "unclassified / entries AS unclassified_rate",
        )
    )
    careers, metrics = materialize_with_metrics(
        pin,
        careers.filter(F.col("entries") >= min_entries).sortWithinPartitions(
            "driver_id"
        ),
        means=F.array(*(F.expr(f"avg({feature})") for feature in _FEATURE_EXPRS)),
        spreads=F.array(
            *(
                F.expr(f"zeroifnull(stddev_pop({feature}))")
                for feature in _FEATURE_EXPRS
            )
        ),
    )
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, mean, stddev in zip(
            _FEATURE_EXPRS, metrics["means"], metrics["spreads"], strict=True
        )
        if stddev > _MIN_SPREAD
    ]
    if not scaled_features:
        return careers.withColumn("cluster", F.lit(0))
    features_df = careers.select("*", to_feature_vector(scaled_features))
    kmeans = KMeans(k=clusters, maxIter=100, tol=0.01, predictionCol="cluster")
    models = (
        kmeans.fit(features_df, {kmeans.seed: seed + run}) for run in range(starts)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
