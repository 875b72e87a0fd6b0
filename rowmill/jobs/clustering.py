"""K-means clustering jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowmill.functions.literals import array_literal
from rowmill.jobs import inputs
from rowmill.models.kmeans import compute_cluster_costs, refine_centres, train_kmeans
from rowmill.session import map_concurrently
from rowmill.sources.scratch import cached, materialize, resolve_output_path
from rowmill.sources.tables import write_table


@inputs.empty_if_no_training_data(
    "cluster INT, centre ARRAY<DOUBLE>, n_points BIGINT, cost DOUBLE"
)
def train_kmeans_job(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    k: int = 10,
    max_iterations: int = 20,
) -> DataFrame:
    """Train and save a k-means model, and return each cluster's centre, point count and cost."""
    output = resolve_output_path(spark, output, "kmeans")
    with cached(
        inputs.load_points(spark, data_dir, source).select("features")
    ) as points_df:
        model = inputs.save_and_reload(
            spark, train_kmeans(points_df, k, max_iterations), output
        )
        return materialize(
            compute_cluster_costs([model], points_df).drop("model"), "cluster-costs"
        )


@inputs.empty_if_no_training_data("line_id BIGINT, cluster INT")
def cluster_points(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    output: str | None = None,
    k: int = 10,
    max_iterations: int = 20,
) -> DataFrame:
    """Train a k-means model and write each point's cluster assignment."""
    output = resolve_output_path(spark, output, "point-clusters")
    with cached(inputs.load_points(spark, data_dir, source)) as points_df:
        model = train_kmeans(points_df, k, max_iterations)
        return write_table(
            points_df.select("line_id", model.prediction().alias("cluster")), output
        )


@inputs.empty_if_no_training_data(
    "k INT, cluster INT, centre ARRAY<DOUBLE>, n_points BIGINT, cost DOUBLE"
)
def kmeans_cost_by_k(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    ks: Sequence[int] = (4, 8, 16),
    max_iterations: int = 20,
) -> DataFrame:
    """Compute cluster costs for several values of k, for choosing k with the elbow method."""
    with cached(
        inputs.load_points(spark, data_dir, source).select("features")
    ) as points_df:
        # Populate the cache first so that concurrent training runs do not each compute the input.
        points_df.count()
        models = map_concurrently(
            spark, lambda k: train_kmeans(points_df, k, max_iterations), ks
        )
        k_col = F.get(array_literal(ks, "int"), "model").alias("k")
        return materialize(
            compute_cluster_costs(models, points_df).select(k_col, "*").drop("model"),
            "cluster-costs",
        )


def refine_saved_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    model: str = "zones",
    output: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Refine saved centres on the current points, preserving cluster IDs, and save them as a new model."""
    output = resolve_output_path(spark, output, "refined-kmeans")
    saved_model = inputs.load_point_model(spark, data_dir, model, "kmeans")
    with cached(
        inputs.load_points(spark, data_dir, source).select("features")
    ) as points_df:
        refined_model = inputs.save_and_reload(
            spark, refine_centres(saved_model, points_df, iterations), output
        )
        clusters_df = materialize(
            compute_cluster_costs([refined_model], points_df), "cluster-costs"
        )
    return clusters_df.select(
        "cluster", F.posexplode("centre").alias("feature", "coordinate"), "n_points"
    )
