"""Behavioural segmentation of addresses based on their receiving and spending activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_distinct, count_if, lit, log1p

from ledgerloom.analytics.chain import activity_date
from ledgerloom.functions.columns import all_not_null, alias_columns
from ledgerloom.operators.grouping import union_with_label
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.history import History

_FEATURE_COLUMNS = ("received_count", "spent_count", "active_days")


def build_address_profiles(history: History) -> DataFrame:
    """Count outputs received, inputs spent and active days per address."""
    activity_by_table = {
        table: history.rows(table, address_col, "block_time")
        .filter(all_not_null(address_col))
        .select(col(address_col).alias("address"), activity_date())
        for table, address_col in (("outputs", "to_address"), ("inputs", "owner_id"))
    }
    aggregates = alias_columns(
        received_count=count_if(col("side") == "outputs"),
        spent_count=count_if(col("side") == "inputs"),
        active_days=count_distinct("activity_date"),
    )
    return (
        union_with_label(activity_by_table, "side").groupBy("address").agg(*aggregates)
    )


def segment_addresses(
    history: History, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Assign a `segment` to each address profile using k-means on the three log1p-transformed features.

    Most addresses share a profile with many others, so the model is trained on distinct profiles weighted by
    address count. K-means can converge to a poor local optimum, so the lowest-cost model across restarts is used.
    """
    profiles = checkpoint(build_address_profiles(history))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = array_to_vector(array(*map(log1p, _FEATURE_COLUMNS)))
    train_df = checkpoint(
        profiles.groupBy(*_FEATURE_COLUMNS).count().withColumn("features", features)
    )
    # Only the row solver handles fewer distinct profiles than segments.
    kmeans = KMeans(
        k=num_segments, solver="row", weightCol="count", predictionCol="segment"
    )
    estimators = [kmeans.copy({kmeans.seed: seed}) for seed in range(num_restarts)]
    models = run_in_parallel(
        train_df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )
