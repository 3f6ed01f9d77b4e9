"""Nearest-neighbour search and clustering of communes by offence distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from civicframe.operators.lookup import join_dimension
from civicframe.operators.neighbours import nearest_neighbours
from civicframe.operators.ordering import number_rows
from civicframe.plans.crime.monthly import SERIES_KEY, filter_valid_counts
from civicframe.sources.tables import read_table
from civicframe.workspace import materialize, temporary_copy

_MIN_STARTS = 3
_MAX_STARTS = 10


def build_offence_profiles(history: DataFrame) -> DataFrame:
    """Return the ``total`` count and a sparse vector of offence shares for each commune with any cases.

    ``axes`` holds the indices (zero-based, in label order) of the commune's offences, and ``values`` their shares.
    Because the vectors are sparse, a mistyped label adds a single entry rather than one for every commune.
    """
    by_offence = (
        filter_valid_counts(history)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("delito_n").alias("n"))
        .filter(col("n") > 0)
    )
    with temporary_copy(by_offence) as counts:
        offences = number_rows(
            counts.select("delito").distinct(), [], ["delito"], "axis"
        )
        entries = sort_array(
            collect_list(struct((col("axis") - 1).cast("int").alias("axis"), "n"))
        )
        shares = transform("entries.n", lambda n: n / col("total"))
        return materialize(
            join_dimension(counts, offences, "delito", null_safe=True)
            .groupBy("cut_comuna")
            .agg(F.sum("n").alias("total"), entries.alias("entries"))
            .select(
                "cut_comuna",
                "total",
                col("entries.axis").alias("axes"),
                shares.alias("values"),
            )
        )


def find_nearest_peers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each commune's ``k`` approximate nearest neighbours by offence profile."""
    points = profiles.withColumnRenamed("cut_comuna", "id")
    return nearest_neighbours(points, k).withColumnRenamed("id", "cut_comuna")


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Assign each commune to a k-means cluster and compute its ``distance`` to the centroid.

    There are ``k`` clusters, or one per distinct profile if fewer, numbered from 1 by their smallest commune code.
    """
    n_clusters = profiles.select("axes", "values").distinct().limit(k).count()
    if not n_clusters:
        return profiles.select(
            "cut_comuna",
            "total",
            lit(1).alias("cluster_no"),
            lit(0.0).alias("distance"),
        )

    with temporary_copy(_with_features(profiles)) as points:
        predictions = materialize(
            _fit_best_kmeans(points, k, n_clusters).transform(points).drop("features")
        )
    clusters = predictions.groupBy("prediction").agg(
        F.min("cut_comuna").alias("first"), count("*").alias("n_members")
    )
    numbered = clusters.withColumn(
        "cluster_no", row_number().over(Window.orderBy("first"))
    )
    entries = join_dimension(predictions, numbered, "prediction").select(
        "cut_comuna",
        "total",
        "cluster_no",
        "n_members",
        inline(arrays_zip("axes", "values")),
    )
    return _compute_centroid_distances(entries)


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add ``features`` as a sparse ML vector, using a JSON round trip because no SQL function builds one."""
    n_features = profiles.agg(F.max(array_max("axes"))).first()[0] + 1
    vector_struct = struct(
        lit(0).alias("type"),
        lit(n_features).alias("size"),
        col("axes").alias("indices"),
        "values",
    )
    return profiles.withColumn(
        "features", from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]
    )


def _compute_centroid_distances(entries: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each commune's profile to its cluster centroid.

    Dimensions missing from a sparse profile are zero, so each contributes the square of the centroid's value.
    """
    centroids = entries.groupBy("cluster_no", "axes").agg(
        (F.sum("values") / F.max("n_members")).alias("mean")
    )
    centroid_stats = struct(
        count("*").alias("n_axes"), F.sum(col("mean") ** 2).alias("squares")
    )
    partial_sums = (
        join_dimension(entries, centroids, "cluster_no", "axes")
        .groupBy("cut_comuna", "total", "cluster_no")
        .agg(
            F.sum((col("values") - col("mean")) ** 2).alias("squares"),
            centroid_stats.alias("own"),
        )
    )
    joined = join_dimension(
        partial_sums,
        centroids.groupBy("cluster_no").agg(centroid_stats.alias("all")),
        "cluster_no",
    )
    missing_dim_squares = when(
        col("own.n_axes") < col("all.n_axes"), col("all.squares") - col("own.squares")
    )
    distance = sqrt(col("squares") + greatest(missing_dim_squares, lit(0.0)))
    return joined.select(
        "cut_comuna", "total", "cluster_no", distance.alias("distance")
    )


def _fit_best_kmeans(points: DataFrame, k: int, n_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the fewest empty clusters, then the lowest cost.

    Each fit converges to a local optimum, which can leave a cluster empty.
    """
    models = {}
    for seed in range(_MAX_STARTS):
        # With zero tolerance, a fit converges only when no commune changes cluster.
        model = KMeans(k=k, seed=seed, initSteps=k, tol=0.0, maxIter=300).fit(points)
        n_empty = n_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        models[n_empty, model.summary.trainingCost] = model
        if seed + 1 >= _MIN_STARTS and min(models)[0] == 0:
            break
    return models[min(models)]


def approx_commune_peers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each commune's most similar peers by offence distribution, for like-for-like comparison."""
    return find_nearest_peers(
        build_offence_profiles(read_table(spark, data_dir, "crime_history")), k
    )


def commune_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster communes by offence distribution."""
    return cluster_profiles(
        build_offence_profiles(read_table(spark, data_dir, "crime_history")), k
    )
