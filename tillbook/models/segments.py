"""Business segmentation by trading times."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from tillbook.functions.dates import is_weekend
from tillbook.rules import DEFAULT_RULES, Rules
from tillbook.session import run_concurrently
from tillbook.storage.scratch import stage

_BUSINESSES_PER_TASK = 500_000


def build_trading_profiles(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the share of each business's sales in each daypart and on weekends."""
    conditions = {
        daypart.name: col("hour").between(daypart.first_hour, daypart.last_hour)
        for daypart in rules.dayparts
    }
    conditions["weekend"] = is_weekend("date")
    return sales.groupBy("business_id").agg(
        *[
            (count_if(condition) / count("*")).alias(f"{name}_share")
            for name, condition in conditions.items()
        ]
    )


def segment_businesses(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Assign each trading profile a `segment` using k-means, keeping the lowest-cost model of several seeded runs."""
    profiles = stage(profiles)
    num_businesses = profiles.count()
    if min(num_businesses, num_segments) < 2:
        return profiles.withColumn("segment", lit(0))

    feature_columns = [name for name in profiles.columns if name != "business_id"]
    features = profiles.withColumn("features", array_to_vector(array(*feature_columns)))
    # K-means initialisation samples each partition, so reproducibility requires a layout that depends only on the data.
    num_partitions = 1 + num_businesses // _BUSINESSES_PER_TASK
    train_df = features.repartition(num_partitions, "business_id").sortWithinPartitions(
        "business_id"
    )
    # The default solver can fail if it finds fewer than k centroids.
    solver = (
        "row"
        if profiles.select(*feature_columns).distinct().count() < num_segments
        else "auto"
    )
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, solver=solver)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        profiles.sparkSession, lambda kmeans: kmeans.fit(train_df), estimators
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )

    # Number segments by sorted centroid so that the IDs do not depend on which run was selected.
    centroids = [tuple(centroid.round(9)) for centroid in best_model.clusterCenters()]
    segment_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return best_model.transform(features).select(
        *profiles.columns, lit(segment_ids)[col("prediction")].alias("segment")
    )
