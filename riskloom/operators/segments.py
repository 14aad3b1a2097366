"""RFM customer segmentation and the proxy risk label for the least recently active segment."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, sqrt, when

from riskloom import schemas, settings
from riskloom.models import kmeans
from riskloom.models.model import Model
from riskloom.models.preparation import Scaler
from riskloom.operators.profiling import (
    compute_class_distribution,
    build_mean_rfm_aggregates,
)
from riskloom.runtime import create_local_dataframe, pinned


def fit_segments(
    rfm: DataFrame,
    num_clusters: int = settings.SEGMENT_COUNT,
    seed: int = settings.SEED,
) -> Model:
    """Fit k-means on standardised RFM, skipping rows with null recency. Clusters are numbered by ascending recency.

    ``rfm`` is scanned twice, so it should already be materialised.
    """
    valid_df = rfm.filter(col("recency").isNotNull())
    scaler = Scaler.fit(valid_df, settings.RFM)
    model = Model(settings.SEGMENTS, scaler.terms(scaler.centers))
    with pinned(
        kmeans.to_points(valid_df, "customer_id", model.coordinates())
    ) as points:
        best_fit = kmeans.fit_kmeans(points, num_clusters, seed=seed)
    return replace(model, centroids=sorted(best_fit.centroids.tolist()))


def refine_segments(
    customers: DataFrame, saved_model: Model
) -> tuple[Model, DataFrame]:
    """Warm-start k-means from the saved centroids so that cluster ids keep their meaning.

    Returns the new model and one row per cluster with its size, centroid and squared error.
    """
    with pinned(
        kmeans.to_points(customers, "customer_id", saved_model.coordinates())
    ) as points:
        [result] = kmeans.run_lloyd(points, [saved_model.centroids])
    centroid_fields = {f"{term.label}_z": schemas.DOUBLE for term in saved_model.terms}
    schema = schemas.struct(
        cluster=schemas.INT,
        customers=schemas.LONG,
        **centroid_fields,
        squared_error=schemas.DOUBLE,
    )
    cluster_rows = [
        dict(zip(schema.names, (cluster, size, *centroid, error)))
        for cluster, (size, centroid, error) in enumerate(
            zip(result.sizes, result.centroids, result.errors)
        )
    ]
    refined_model = Model(
        saved_model.name, saved_model.terms, centroids=result.centroids.tolist()
    )
    return refined_model, create_local_dataframe(
        customers.sparkSession, cluster_rows, schema
    )


def with_segments(customers: DataFrame, model: Model) -> DataFrame:
    """Add each customer's nearest ``cluster`` and the ``distance`` to its centroid."""
    assigned_df = kmeans.assign(customers, model.coordinates(), model.centroids)
    return assigned_df.withColumn("distance", sqrt("squared_distance")).drop(
        "squared_distance"
    )


def with_risk_label(clustered_df: DataFrame) -> DataFrame:
    """Add ``risk_label``: 1 for the cluster with the highest mean recency. Ties go to the lowest cluster id."""
    mean_recency_df = (
        clustered_df.groupBy("cluster").agg(avg("recency").alias("recency")).dropna()
    )
    high_risk_row = mean_recency_df.orderBy(desc("recency"), "cluster").first()
    is_high_risk = col("cluster") == (high_risk_row["cluster"] if high_risk_row else -1)
    return clustered_df.withColumn("risk_label", is_high_risk.cast("int"))


def assign_proxy_labels(rfm: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster`` and ``risk_label`` to RFM rows. Both are null where recency is null."""
    cluster = when(col("recency").isNotNull(), col("cluster"))
    return with_risk_label(
        with_segments(rfm, model).withColumn("cluster", cluster).drop("distance")
    )


def profile_segments(labelled_df: DataFrame) -> DataFrame:
    """Return the size, customer share, mean RFM and risk label of each cluster."""
    profile_df = compute_class_distribution(
        labelled_df,
        "cluster",
        *build_mean_rfm_aggregates(),
        F.max("risk_label").alias("risk_label"),
    )
    return profile_df.drop("ratio").withColumnsRenamed(
        {"n": "customers", "share": "customer_share"}
    )
