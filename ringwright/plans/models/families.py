"""Cluster structures into broad families with k-means on binary fragment vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, desc, expr, lit, when

from ringwright.operators.fragment_sets import (
    FragmentSets,
    chemotypes,
    postings,
    build_sets_by_id,
)
from ringwright.operators.skew import balanced_join
from ringwright.sources.scratch import materialize
from ringwright.sources.tables import Tables, read_table, write_table

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Centres:
    """Cluster centroids, stored as a table with one row per ``fragment_h4``.

    The ``shares`` column holds the fraction of each cluster's ids that contain the fragment.
    ``norms`` holds the squared L2 norms of the centroids. Both are null for an empty cluster.
    """

    table: DataFrame
    norms: list[float | None]

    @classmethod
    def of(cls, table: DataFrame, num_clusters: int) -> "Centres":
        """Create an instance from a centroid table, computing the squared norms."""
        norm_exprs = (
            f"sum(shares[{cluster_no}] * shares[{cluster_no}])"
            for cluster_no in range(num_clusters)
        )
        return cls(table, list(table.selectExpr(*norm_exprs).first()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centres":
        """Load the centroids saved by ``library_clusters``."""
        table = spark.read.parquet(path)
        return cls.of(table, len(table.first().shares))

    def distances(self, members: DataFrame, key: str) -> DataFrame:
        """Compute the squared ``distances`` to all centroids and the ``nearest`` cluster for each ``key``.

        ``members`` must have a ``fragment_h4`` column. For a set of n fragments and a centroid m,
        the squared distance is n - 2 * (sum of m over the set) + |m| ** 2.
        """
        distances_sql = ", ".join(
            (
                "NULL"
                if norm is None
                else f"count(*) - 2 * nvl(sum(shares[{cluster_no}]), 0) + {norm}D"
            )
            for cluster_no, norm in enumerate(self.norms)
        )
        return (
            balanced_join(
                members.select(key, "fragment_h4"), self.table, ["fragment_h4"], "left"
            )
            .groupBy(key)
            .agg(expr(f"cast(array({distances_sql}) AS array<double>) AS distances"))
            .withColumn(
                "nearest",
                expr("int(array_position(distances, array_min(distances))) - 1"),
            )
        )

    def assign(self, loaded_fragments: DataFrame) -> DataFrame:
        """Assign each newly loaded id to its nearest cluster."""
        return self.distances(postings(loaded_fragments), "id").selectExpr(
            "id", "nearest AS cluster_no"
        )


def _initialize_clusters(sets: FragmentSets, num_clusters: int) -> DataFrame:
    """Compute the initial cluster assignments from the most frequent fragments.

    Sets are split on the most frequent fragment, then on the rarest of the other top fragments
    that they contain. Later iterations never increase the k-means cost, so the final clusters
    are at least as compact as this initial split.
    """
    half = num_clusters // 2
    counts = sets.members.groupBy("fragment_h4").agg(F.sum("n_ids").alias("n"))
    top_fragments = [
        row.fragment_h4 for row in counts.orderBy(desc("n"), "fragment_h4").head(half)
    ]
    rank = array_position(lit(top_fragments).cast("array<string>"), col("fragment_h4"))
    return (
        sets.members.withColumn("rank", rank)
        .groupBy("set_id", "n_ids")
        .agg(
            expr(
                f"int(if(any(rank = 1), {half}, 0) + greatest(max(rank) - 1, 0)) AS cluster_no"
            )
        )
    )


def _compute_centroids(
    sets: FragmentSets, assignments: DataFrame, num_clusters: int
) -> Centres:
    sizes = dict(assignments.groupBy("cluster_no").sum("n_ids").collect())
    means_sql = ", ".join(
        f"sum(if(cluster_no = {i}, n_ids, 0)) / {sizes.get(i, 'NULL')}"
        for i in range(num_clusters)
    )
    clustered = sets.transform(
        lambda df: balanced_join(
            df, assignments.select("set_id", "cluster_no"), ["set_id"]
        )
    )
    table = clustered.members.groupBy("fragment_h4").agg(
        expr(f"array({means_sql}) AS shares")
    )
    return Centres.of(materialize(table, "cluster-means"), num_clusters)


def _reseed_empty_clusters(scored: DataFrame, centroids: Centres) -> dict[str, int]:
    """Map the sets farthest from their nearest centroid to empty clusters, one per cluster where available."""
    empty_clusters = [
        cluster_no for cluster_no, norm in enumerate(centroids.norms) if norm is None
    ]
    farthest = (
        scored.filter(col("misfit") > _ROUNDING_TOLERANCE)
        .orderBy(desc("misfit"), "set_id")
        .head(len(empty_clusters))
    )
    return {row.set_id: cluster_no for row, cluster_no in zip(farthest, empty_clusters)}


def k_means(
    sets: FragmentSets, num_clusters: int, tolerance: float
) -> tuple[DataFrame, Centres]:
    """Run k-means and return the ``cluster_no`` of each ``set_id`` with the centroids of those assignments.

    Sets are reassigned to their nearest centroid until the fraction of ids that would change
    cluster is at most ``tolerance``. An empty cluster is reseeded with a single set. Every
    iteration reduces the sum of squared distances, which guarantees termination.
    """
    assignments = materialize(
        _initialize_clusters(sets, num_clusters), "cluster-members"
    )
    while True:
        centroids = _compute_centroids(sets, assignments, num_clusters)
        scored = assignments.join(
            centroids.distances(sets.members, "set_id"), "set_id"
        ).selectExpr(
            *assignments.columns,
            "array_min(distances) AS misfit",
            f"if(distances[cluster_no] > array_min(distances) + {_ROUNDING_TOLERANCE}, nearest, cluster_no) AS next_no",
        )
        scored = materialize(scored, "cluster-members")
        reassigned_fraction = (
            scored.selectExpr(
                "sum(if(next_no = cluster_no, 0, n_ids)) / sum(n_ids)"
            ).first()[0]
            or 0
        )
        new_seeds = _reseed_empty_clusters(scored, centroids)
        if reassigned_fraction <= tolerance and not new_seeds:
            return assignments, centroids
        seed_exprs = (
            when(col("set_id") == set_id, cluster_no)
            for set_id, cluster_no in new_seeds.items()
        )
        assignments = scored.select(
            "set_id", "n_ids", coalesce(*seed_exprs, "next_no").alias("cluster_no")
        )


def library_clusters(
    spark: SparkSession,
    data: Tables,
    output: str | None = None,
    clusters: int = 20,
    tolerance: float = 0.02,
) -> DataFrame:
    """Cluster all structures into broad families and save the centroids for assigning later loads."""
    sets_by_id = build_sets_by_id(read_table(spark, data, "loaded_fragments")).stored(
        "fragment-sets"
    )
    distinct_sets = chemotypes(sets_by_id)
    assignments, centroids = k_means(distinct_sets, clusters, tolerance)
    write_table(centroids.table, output, "cluster-centres")
    clusters_by_digest = distinct_sets.sets.join(assignments, "set_id").select(
        "digest", "cluster_no"
    )
    ids = sets_by_id.sets.selectExpr("set_id AS id", "digest")
    return balanced_join(ids, clusters_by_digest, ["digest"]).select("id", "cluster_no")
