"""Client segmentation by card usage, using k-means on standardised features."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from decant.models.fitting import (
    Scale,
    assemble_features,
    filter_complete_records,
    compute_scales,
)
from decant.session import map_concurrently, materialize, create_small_dataframe
from decant.storage import Table, Warehouse

FEATURES = (
    "credit_limit",
    "avg_utilization_ratio",
    "total_trans_amt",
    "total_trans_ct",
)

SEGMENT_CENTRES = Table("business", "client_segment_centres")

_SCHEMA = (
    "segment int, feature string, mean double, deviation double, scaled_centre double"
)


def fit_segments(
    warehouse: Warehouse, clients: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> None:
    """Fit ``num_segments`` clusters and store their centroids with the feature scaling used for distances.

    k-means can converge to a poor local optimum, so the best of ``num_runs`` runs is kept.
    """
    complete_records = filter_complete_records(clients, FEATURES)
    record_count, scales = compute_scales(complete_records, FEATURES)
    feature_vectors = materialize(
        complete_records.select(
            assemble_features([scale.standardized() for scale in scales])
        )
    )

    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        # Use one initialisation step per segment so that even very rare points can be picked as centroids.
        model = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=0.005
        ).fit(feature_vectors)
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    centroids = (
        min(map_concurrently(warehouse.spark, fit_kmeans, range(num_runs)))[1]
        if record_count
        else []
    )
    rows = [
        (segment, *scale, coord)
        for segment, centroid in enumerate(centroids)
        for scale, coord in zip(scales, centroid)
    ]
    warehouse.replace(
        SEGMENT_CENTRES, create_small_dataframe(warehouse.spark, rows, _SCHEMA)
    )


def assign_segments(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Assign each record the ``segment`` of its nearest stored centroid, dropping records with missing features."""
    squared_distances = {}
    for segment, feature, mean, stddev, coord in sorted(
        warehouse.read(SEGMENT_CENTRES).collect()
    ):
        diff = Scale(feature, mean, stddev).standardized() - coord
        squared_distances[segment] = diff * diff + squared_distances.get(segment, 0.0)
    return (
        filter_complete_records(clients, FEATURES)
        .withColumn(
            "distances", array(*squared_distances.values()).cast("array<double>")
        )
        .withColumn(
            "segment", expr("int(array_position(distances, array_min(distances)) - 1)")
        )
        .drop("distances")
    )
