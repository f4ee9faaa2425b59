"""Cluster locations by solar and storage capacity."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, count, expr, lit

from meterlink.functions.text import is_not_blank
from meterlink.operators.rollup import cast_sums_to_double, aggregate_location_capacity
from meterlink.runtime import run_concurrently, materialize

# Locations in the same grid cell differ by about 2 percent in capacity and are clustered as one
# weighted point, so the cost per iteration is independent of the number of locations.
_CELLS_PER_UNIT = 50
_SEEDS = range(4)

_X, _Y = "log1p(solar_kw)", "log1p(storage_kw)"


def segment_locations(units: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each location to the nearest of ``num_segments`` k-means centroids in log space.

    Segments are numbered from 0 in ascending order of solar capacity.
    """
    cleaned_units = units.filter(is_not_blank("sel")).withColumn(
        "kw", expr("if(kw > 0, kw, NULL)")
    )
    locations = aggregate_location_capacity(cleaned_units).select(
        "sel", "solar_kw", "storage_kw"
    )
    locations = materialize(
        cast_sums_to_double(locations, "solar_kw", "storage_kw"), "locations"
    )
    distance_exprs = [
        f"named_struct('distance', pow({_X} - {x!r}D, 2) + pow({_Y} - {y!r}D, 2), 'segment', {i})"
        for i, (x, y) in enumerate(_fit_centroids(locations, num_segments))
    ]
    cluster_id = expr(f"array_min(array({', '.join(distance_exprs)})).segment")
    # Order by the actual segment means, since the centroids only approximate them.
    means = (
        locations.groupBy(cluster_id.alias("centre"))
        .agg(expr(f"avg({_X}) AS mean"))
        .collect()
    )
    cluster_order = [row.centre for row in sorted(means, key=lambda row: row.mean)] or [
        0
    ]
    return locations.withColumn(
        "segment", array_position(lit(cluster_order), cluster_id).cast("int") - 1
    )


def _fit_centroids(locations: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means with several seeds and return the centroids with the lowest training cost."""
    if locations.isEmpty():
        return [[0.0, 0.0]]
    cells = (
        locations.groupBy(
            *[expr(f"floor({axis} * {_CELLS_PER_UNIT})") for axis in (_X, _Y)]
        )
        .agg(expr(f"array(avg({_X}), avg({_Y})) AS point"), count("*").alias("weight"))
        .select("point", "weight")
        .orderBy("point")
    )
    cells = materialize(cells, "cells").withColumn("features", array_to_vector("point"))
    fit_jobs = [
        partial(
            KMeans(
                k=num_segments, weightCol="weight", seed=seed, maxIter=100, tol=1e-3
            ).fit,
            cells,
        )
        for seed in _SEEDS
    ]
    best_model = min(
        run_concurrently(cells.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
