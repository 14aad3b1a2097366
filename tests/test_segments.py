"""Test clustering and proxy labels against a NumPy implementation of Lloyd's algorithm."""

import numpy as np
import pytest

from riskloom import settings
from riskloom.jobs import segments as jobs
from riskloom.models.model import Model, Term
from riskloom.operators import segments
from riskloom.sources.data_folder import get_table_path, read
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import load_model
from riskloom.sources.tables import Table
from tests.support import QUERIES, assert_rows, create_df

RFM_SCHEMA = "customer_id string, recency bigint, frequency bigint, monetary double"


def assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    clusters = None
    while not np.array_equal(
        clusters, clusters := assign_nearest_centroids(points, centroids)
    ):
        centroids = np.array(
            [
                points[clusters == i].mean(axis=0) if i in clusters else centroid
                for i, centroid in enumerate(centroids)
            ]
        )
    return clusters, centroids


def compute_inertia(points: np.ndarray, clusters: np.ndarray) -> float:
    return sum(
        points[clusters == i].var(axis=0).sum() * (clusters == i).sum()
        for i in set(clusters)
    )


def test_three_customers_form_three_clusters_and_least_recent_is_high_risk(spark):
    rfm_df = create_df(
        spark,
        [
            ("a", 3, 2, 15.0),
            ("b", 1, 2, 5.0),
            ("c", 0, 1, 50.0),
            ("timeless", None, 1, 0.0),
        ],
        RFM_SCHEMA,
    )
    labelled_df = segments.assign_proxy_labels(rfm_df, segments.fit_segments(rfm_df))
    assert_rows(
        labelled_df.select("customer_id", "cluster", "risk_label"),
        [("a", 2, 1), ("b", 1, 0), ("c", 0, 0), ("timeless", None, None)],
    )


@pytest.mark.parametrize("size", [0, 9])
def test_fit_segments_requires_three_distinct_points(spark, size):
    rfm_df = create_df(
        spark, [(str(i), i % 2, 1, 0.1) for i in range(size)], RFM_SCHEMA
    )
    with pytest.raises(ValueError, match="at least 3 distinct points"):
        segments.fit_segments(rfm_df)


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_labels_use_converged_clusters_with_inertia_close_to_best_restart(
    spark, request, folder
):
    labelled_pdf = QUERIES["label_customers"](
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert labelled_pdf.cluster.isna().equals(labelled_pdf.recency.isna())
    clustered_pdf = labelled_pdf.dropna()
    rfm = clustered_pdf[list(settings.RFM)].to_numpy(float)
    clusters = clustered_pdf.cluster.to_numpy(int)
    points = (rfm - rfm.mean(axis=0)) / rfm.std(axis=0)
    centroids = np.array([points[clusters == i].mean(axis=0) for i in range(3)])
    assert np.array_equal(assign_nearest_centroids(points, centroids), clusters)
    assert np.array_equal(
        clustered_pdf.risk_label, clusters == centroids[:, 0].argmax()
    )

    rng = np.random.default_rng(0)
    weights = (points**2).sum(axis=1)
    random_inits = (
        rng.choice(points, 3, replace=False, p=weights / weights.sum())
        for _ in range(100)
    )
    best_inertia = min(
        compute_inertia(points, run_lloyd_kmeans(points, init)[0])
        for init in random_inits
    )
    assert compute_inertia(points, clusters) <= 1.01 * best_inertia


def test_segment_report_matches_clusters_regardless_of_partitioning(
    spark, tiny, tmp_path, request
):
    labelled_pdf = QUERIES["label_customers"](spark, tiny).toPandas().dropna()
    request.getfixturevalue("as_if_large")
    report_df = jobs.report_segments(
        spark, get_table_path(tiny, "wallet_txns"), str(tmp_path)
    )
    expected = [
        (
            int(i),
            len(pdf),
            len(pdf) / len(labelled_pdf),
            *pdf[list(settings.RFM)].mean(),
            int(pdf.risk_label.max()),
        )
        for i, pdf in labelled_pdf.groupby("cluster")
    ]
    assert_rows(report_df, expected)
    assert Table(
        spark, str(tmp_path / "scatter")
    ).read().toPandas().customers.sum() == 2 * len(labelled_pdf)
    assert Table(
        spark, str(tmp_path / "labels")
    ).read().toPandas().customers.sum() == len(labelled_pdf)


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_refine_segments_matches_lloyd_and_saves_centroids(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    model = Registry(spark, data_dir).load(settings.SEGMENTS)
    profiles_pdf = read(spark, data_dir, "customer_profiles").toPandas()
    points = np.column_stack(
        [
            (profiles_pdf[t.feature].fillna(t.fill) - t.center) / t.spread
            for t in model.terms
        ]
    )
    clusters, centroids = run_lloyd_kmeans(points, np.array(model.centroids))
    expected = [
        (
            i,
            (clusters == i).sum(),
            *centroid,
            ((points[clusters == i] - centroid) ** 2).sum(),
        )
        for i, centroid in enumerate(centroids)
    ]
    assert_rows(
        jobs.refine_segments(
            spark,
            get_table_path(data_dir, "customer_profiles"),
            data_dir,
            str(tmp_path),
        ),
        expected,
    )
    np.testing.assert_allclose(
        load_model(spark, str(tmp_path / "models"), settings.SEGMENTS).centroids,
        centroids,
    )


def test_ties_resolve_to_lowest_cluster_id_and_empty_clusters_keep_centroids(spark):
    model = Model("segments", (Term("recency"),), centroids=[[0.0], [2.0], [99.0]])
    _, clusters_df = segments.refine_segments(
        create_df(spark, [("a", 1, 1, 0.0)], RFM_SCHEMA), model
    )
    assert_rows(clusters_df, [(0, 1, 1.0, 0.0), (1, 0, 2.0, 0.0), (2, 0, 99.0, 0.0)])
