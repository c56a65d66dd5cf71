"""Clustering of embedding vectors around integer centroids, in built-in expressions only.

Vectors are scaled and floored to integers, so every distance, sum and
centroid is exact and doesn't depend on how rows are dealt to tasks.  The
centroids are literals in the plan: each round reads the vectors once, and
what crosses the network and reaches the driver is one row of column sums
for each cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored

#: Scaled components are held within this range, so that a distance always fits 64 bits.
WIDEST = 1 << 27
CLUSTERS = "cluster int, n_vectors long, inertia long, total_inertia long, centroid array<long>"


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v``, the floor of each component times ``scale``, of the complete vectors.

    Vectors of another length, or with a null, NaN or infinite component, are left out.
    """
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * float(scale), F.lit(float(WIDEST))), F.lit(-float(WIDEST)))))
    return vectors.where((F.size(vector) == dimensions) & usable).select(F.col(id_col).alias("id"), scaled.alias("v"))


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors with the smallest hashes of ``seed:id``.  Vectors without an id come last; ties go by the components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [row.v for row in vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).select("v").collect()]


def _nearest(centroids: list[list[int]]) -> Column:
    """``distance`` and ``cluster`` of the nearest centroid; of equally near ones, the first."""
    near = []
    for cluster, centroid in enumerate(centroids):
        literal = ", ".join(f"{x}L" for x in centroid)
        near.append(f"struct(aggregate(zip_with(v, array({literal}), (a, b) -> (a - b) * (a - b)), 0L, (sum, x) -> sum + x)"
                    f" as distance, {cluster} as cluster)")
    return F.expr(f"array_min(array({', '.join(near)}))")


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the floor of the mean of its vectors; one without vectors stays.

    Components are summed as rows of one column: a plan with a sum for each
    dimension would generate methods too long for the JVM to compile.
    """
    nearest = vectors.select(_nearest(centroids).alias("near"), "v")  # before the components become rows
    sums = nearest.select("near.cluster", F.posexplode("v").alias("place", "x")).groupBy("cluster", "place").agg(F.sum("x").alias("total"), F.count("x").alias("n"))
    moved = [list(centroid) for centroid in centroids]
    for cluster, place, total, n in sums.collect():  # a row for each component of each cluster
        moved[cluster][place] = total // n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign every complete vector to the nearest of at most ``clusters`` centroids, after ``rounds`` moves.

    Returns two tables: the assignment (the id, ``cluster`` and squared
    ``distance``, a row for each complete vector), and the clusters
    (``cluster``, ``n_vectors``, the summed distances ``inertia`` and
    ``total_inertia`` of the cluster and of all, and the integer ``centroid``).

    Vectors of another length or with a null or non-finite component are left
    out.  Ids may be null or repeat, and rows may be copies.  With fewer
    complete vectors than ``clusters``, each is a centroid; with none, both tables
    are empty.  Other columns are ignored.  An inertia beyond 64 bits is null.
    """
    spark, name = vectors.sparkSession, f"`{id_col}`"
    kind = vectors.select(id_col).schema[0].dataType.simpleString()
    whole = integer_vectors(vectors, dimensions, scale, id_col, vector_col)
    centroids = starting_centroids(whole, clusters, seed)
    if not centroids:
        return (spark.createDataFrame([], f"{name} {kind}, cluster int, distance long"),
                spark.createDataFrame([], CLUSTERS))
    for _ in range(rounds):
        centroids = _moved(whole, centroids)
    assigned = stored(whole.select("id", _nearest(centroids).alias("near")).select(
        F.col("id").alias(id_col), "near.cluster", "near.distance"), "clusters")
    # A row for each cluster.
    sizes = {row.cluster: (row.n, row.inertia) for row in assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    total = sum(inertia for _, inertia in sizes.values())
    rows = [(k, *map(_in_64_bits, (*sizes.get(k, (0, 0)), total)), centroid) for k, centroid in enumerate(centroids)]
    return assigned, spark.createDataFrame(rows, CLUSTERS)


def _in_64_bits(x) -> int | None:
    return int(x) if x < 1 << 63 else None


def centroid_digest(centroid: Column) -> Column:
    """SHA-256 of the components, written in decimal with commas between them."""
    return F.sha2(F.concat_ws(",", centroid.cast("array<string>")), 256)
