"""Vendor segmentation for payment policy."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.plans.settlement import settlements
from duebook.sources.tables import Source, Tables
from duebook.storage.scratch import materialize

_FEATURES = {
    "log_volume": "ln(count(*))",
    "late_share": "count_if(days_late > 0) / count(*)",
    "open_share": "count_if(settled_day IS NULL) / count(*)",
}


def vendor_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster vendors by installment count and the fractions paid late and still open.

    Runs k-means on standardised features. Segments are numbered from 0 by ascending volume.
    """
    vendors = materialize(
        settlements(Tables.of(spark, source))
        .filter("pro_id IS NOT NULL")
        .groupBy("pro_id")
        .agg(*(expr(f"{feature} AS {name}") for name, feature in _FEATURES.items()))
        .sortWithinPartitions("pro_id")
    )
    if vendors.isEmpty():
        return vendors.selectExpr("*", "0 AS segment")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(k=segments, seed=seed, maxIter=50, tol=0.02),
        ]
    ).fit(vendors)
    centroids = model.stages[-1].clusterCenters()
    volumes = [(centroid[0], cluster) for cluster, centroid in enumerate(centroids)]
    segment_ids = ", ".join(str(sorted(volumes).index(volume)) for volume in volumes)
    return model.transform(vendors).selectExpr(
        *vendors.columns, f"array({segment_ids})[prediction] AS segment"
    )
