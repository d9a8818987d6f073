"""Seeded k-means that produces no empty clusters and is independent of input partitioning.

Centroids are initialized from a small sample of distinct vectors. Each iteration then computes partial cluster sums
within the tasks, so each task emits only ``k`` vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tastegrid.errors import InputError
from tastegrid.kernels.arrays import sum_rows_by_group, to_matrix
from tastegrid.kernels.network import Tower
from tastegrid.model import broadcast_parameters
from tastegrid.operators.ordering import sample_distinct
from tastegrid.operators.summing import PART_SCHEMA, add_up, part_row
from tastegrid.sources.workspace import materialize

SAMPLE_PER_CLUSTER = 32
SAMPLE_PASSES = 10
INITIAL_PASSES = 4
SAMPLE_ROWS_PER_TASK = 4096
MAX_PASSES = 100
SETTLED_SHARE = 0.015


class Clusters(NamedTuple):
    """Vectors are assigned to the nearest of ``anchors``; ``centres`` are the means of the resulting clusters."""

    anchors: np.ndarray
    centres: np.ndarray


def sample_distinct_vectors(vectors_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample vectors for fitting ``k`` clusters, deduplicated so that a frequent vector cannot dominate the sample."""
    return sample_distinct(
        vectors_df, "cast(vector as array<float>)", k * SAMPLE_PER_CLUSTER, seed
    )


def fit_initial_centres(sample_df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Fit ``k`` centroids (at most one per distinct vector) with a few distributed iterations over a sample."""
    num_partitions = math.ceil(k * SAMPLE_PER_CLUSTER / SAMPLE_ROWS_PER_TASK)
    vectors_df = materialize(sample_df.select("vector").repartition(num_partitions))
    seed_points_df = vectors_df.orderBy(
        xxhash64(lit(seed), col("vector").cast("array<float>"))
    ).limit(k)
    seed_points = to_matrix(seed_points_df.toArrow()["vector"])
    centroids = seed_points = np.unique(seed_points, axis=0)
    for _ in range(INITIAL_PASSES):
        centroids = _update_centroids(
            *_run_kmeans_pass(vectors_df, num_partitions, centroids, centroids[:1])[:2],
            seed_points,
        )
    return centroids


def k_means(vectors_df: DataFrame, k: int, seed: int) -> Clusters:
    """Run Lloyd's algorithm on a materialized DataFrame until at most ``SETTLED_SHARE`` of the vectors change cluster.

    Raises if the input is empty or the algorithm does not converge within ``MAX_PASSES`` iterations.
    """
    sample = to_matrix(sample_distinct_vectors(vectors_df, k, seed).toArrow()["vector"])
    if not len(sample):
        raise InputError("there are no vectors to cluster")
    prev_centroids = _fit_kmeans_on_sample(sample, k, seed)
    num_partitions = vectors_df.rdd.getNumPartitions()
    sums, counts, _ = _run_kmeans_pass(
        vectors_df, num_partitions, prev_centroids, prev_centroids
    )
    for _ in range(MAX_PASSES):
        centroids = _update_centroids(sums, counts, sample)
        all_nonempty = counts.all()
        sums, counts, num_reassigned = _run_kmeans_pass(
            vectors_df, num_partitions, centroids, prev_centroids
        )
        if all_nonempty and num_reassigned <= SETTLED_SHARE * counts.sum():
            return Clusters(prev_centroids, centroids)
        prev_centroids = centroids
    raise InputError(
        f"k-means has not settled after {MAX_PASSES} passes; try another seed or fewer clusters"
    )


def assign_clusters(
    vectors_df: DataFrame, clusters: Clusters, tower: Tower | None = None
) -> DataFrame:
    """Add each vector's ``cluster_no`` and ``squared_distance`` to its centroid, after embedding by ``tower`` if given."""
    params_bc = broadcast_parameters(vectors_df.sparkSession, *clusters, *(tower or ()))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, centroids, *layers = params_bc.value
        for batch in batches:
            points = to_matrix(batch["vector"])
            points = Tower(*layers).embed(points) if layers else points
            labels = _assign_clusters(points, anchors)
            sq_distances = ((points - centroids[labels]) ** 2).sum(axis=1)
            assigned_batch = batch.append_column(
                "cluster_no", pa.array(labels, pa.int32())
            )
            yield assigned_batch.append_column(
                "squared_distance", pa.array(sq_distances)
            )

    new_fields = [
        StructField("cluster_no", IntegerType()),
        StructField("squared_distance", DoubleType()),
    ]
    return vectors_df.mapInArrow(
        assign_batches, StructType([*vectors_df.schema, *new_fields])
    )


def _run_kmeans_pass(
    vectors_df: DataFrame,
    num_partitions: int,
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> list[np.ndarray]:
    """Assign vectors to ``centroids`` and return the cluster sums, cluster sizes and number of reassigned vectors."""
    centroids_bc = broadcast_parameters(
        vectors_df.sparkSession, centroids, prev_centroids
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = centroids_bc.value
        sums = np.zeros_like(current)
        counts = np.zeros(len(current), np.int64)
        num_reassigned = 0
        for batch in batches:
            points = to_matrix(batch["vector"])
            labels = _assign_clusters(points, current)
            sums += sum_rows_by_group(points, labels, len(current))
            counts += np.bincount(labels, minlength=len(current))
            num_reassigned += np.count_nonzero(
                labels != _assign_clusters(points, previous)
            )
        yield part_row(
            TaskContext.get().partitionId(), [sums, counts, np.array(num_reassigned)]
        )

    return add_up(
        vectors_df.select("vector").mapInArrow(aggregate_partition, PART_SCHEMA),
        num_partitions,
    )


def _fit_kmeans_on_sample(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Initialize centroids with k-means++ (Arthur and Vassilvitskii, 2007), then run a few local iterations."""
    rng = np.random.default_rng(seed)
    seed_indices = [0]
    sq_distances = np.full(len(sample), np.inf)
    while len(seed_indices) < min(k, len(sample)):
        sq_distances = np.minimum(
            sq_distances, ((sample - sample[seed_indices[-1]]) ** 2).sum(axis=1)
        )
        seed_indices.append(
            rng.choice(len(sample), p=sq_distances / sq_distances.sum())
        )
    centroids = sample[seed_indices]
    for _ in range(SAMPLE_PASSES):
        labels = _assign_clusters(sample, centroids)
        centroids = _update_centroids(
            sum_rows_by_group(sample, labels, len(centroids)),
            np.bincount(labels, minlength=len(centroids)),
            sample,
        )
    return centroids


def _update_centroids(
    sums: np.ndarray, counts: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Return the cluster means. Empty clusters are reseeded with the sample points farthest from any centroid."""
    centroids = sums / np.maximum(counts, 1)[:, None]
    is_empty = counts == 0
    if is_empty.any():
        active_centroids = centroids[~is_empty]
        sq_distances = (
            (sample - active_centroids[_assign_clusters(sample, active_centroids)]) ** 2
        ).sum(axis=1)
        centroids[is_empty] = sample[np.argsort(-sq_distances)[: is_empty.sum()]]
    return centroids


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)
