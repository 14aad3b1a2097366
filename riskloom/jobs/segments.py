"""Jobs that cluster customers on RFM and derive the proxy risk label."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas, settings
from riskloom.operators import customers, profiling, segments
from riskloom.runtime import log_table, run_concurrently
from riskloom.sources.readers import read_profiles, read_transactions
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import save_models
from riskloom.sources.tables import publish, publish_report


def _write_labelled(
    spark: SparkSession, transactions: str, output: str, seed: int
) -> DataFrame:
    rfm_df = customers.rfm(read_transactions(spark, transactions, schemas.RFM_INPUTS))
    model = segments.fit_segments(rfm_df, seed=seed)
    labelled_df, _ = run_concurrently(
        spark,
        lambda: publish(
            segments.assign_proxy_labels(rfm_df, model), f"{output}/customers"
        ),
        lambda: save_models(spark, f"{output}/models", model),
    )
    return labelled_df


def _build_segment_profiles(labelled_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "segments": segments.profile_segments(labelled_df),
        "labels": profiling.profile_risk_labels(labelled_df),
    }


def label_customers(
    spark: SparkSession, transactions: str, output: str, seed: int = settings.SEED
) -> DataFrame:
    """Cluster the customers and label the least recently active cluster as high risk.

    Writes ``customers``, the centroids as ``models``, and the mean RFM of the ``segments`` and ``labels``.
    """
    labelled_df = _write_labelled(spark, transactions, output, seed)
    report = publish_report(_build_segment_profiles(labelled_df), output)
    log_table("Segments; risk_label marks the high-risk cluster", report["segments"])
    log_table("Mean RFM per label", report["labels"])
    return labelled_df


def report_segments(
    spark: SparkSession, transactions: str, output: str, seed: int = settings.SEED
) -> DataFrame:
    """Cluster the customers and write the chart data: ``segments``, ``labels`` and ``scatter``."""
    labelled_df = _write_labelled(spark, transactions, output, seed)
    report = {
        **_build_segment_profiles(labelled_df),
        "scatter": profiling.compute_scatter_density(labelled_df),
    }
    return publish_report(report, output)["segments"]


def assign_segments(
    spark: SparkSession, transactions: str, registry: str, output: str
) -> DataFrame:
    """Assign segments and risk labels to customers with the Production model, without refitting it."""
    transactions_df = read_transactions(spark, transactions, schemas.RFM_INPUTS)
    model = Registry(spark, registry).load(settings.SEGMENTS)
    labelled_df = segments.with_risk_label(
        segments.with_segments(customers.rfm(transactions_df), model)
    )
    return publish(
        labelled_df.select("customer_id", "cluster", "distance", "risk_label"), output
    )


def refine_segments(
    spark: SparkSession, profiles: str, registry: str, output: str
) -> DataFrame:
    """Refit the Production segments on the customer table. Writes ``segments`` and the new ``models``."""
    production_model = Registry(spark, registry).load(settings.SEGMENTS)
    refined_model, clusters_df = segments.refine_segments(
        read_profiles(spark, profiles, production_model.features), production_model
    )
    save_models(spark, f"{output}/models", refined_model)
    return publish(clusters_df, f"{output}/segments")
