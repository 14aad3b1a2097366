"""Tests for preprocessing, trees and model scoring against reference implementations, and for persistence."""

import math
import tracemalloc
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from riskloom import schemas
from riskloom.functions import risk
from riskloom.jobs import preparation as jobs
from riskloom.models import preparation
from riskloom.models.model import Model, Term
from riskloom.models.preparation import Imputer, OneHotEncoder, Scaler, fit_terms
from riskloom.models.shapley import TreeExplainer
from riskloom.models.trees import LeafIndex, LeafBounds, Tree
from riskloom.operators import customers, scoring
from riskloom.sources.data_folder import get_table_path
from riskloom.sources.saved_models import (
    ModelNotFoundError,
    load_model,
    load_transformer,
    save_models,
    save_transformer,
)
from tests.support import assert_rows, create_df, write_parquet

NAN = float("nan")


def generate_random_tree(
    rng: np.random.Generator, num_features: int, max_depth: int, branching: float = 0.85
) -> Tree:
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_id = len(nodes)
        nodes.append((0, 0.0, node_id, node_id, rng.integers(1, 50), rng.random()))
        if remaining_depth and rng.random() < branching:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            sample_counts, means = zip(nodes[left][4:], nodes[right][4:])
            split = rng.integers(num_features), float(rng.integers(-2, 3))
            nodes[node_id] = (
                *split,
                left,
                right,
                sum(sample_counts),
                np.average(means, weights=sample_counts),
            )
        return node_id

    build_subtree(max_depth)
    return Tree(*map(np.array, zip(*nodes)))


def expected_value(
    tree: Tree, point, known_features, node: int = 0, remaining_depth: int = 99
) -> float:
    children = tree.left[node], tree.right[node]
    if children[0] == children[1] or not remaining_depth:
        return tree.value[node]
    if tree.feature[node] in known_features:
        child = children[int(point[tree.feature[node]] > tree.threshold[node])]
        return expected_value(tree, point, known_features, child, remaining_depth - 1)
    return (
        sum(
            tree.samples[c] * expected_value(tree, point, known_features, c)
            for c in children
        )
        / tree.samples[node]
    )


def predict(trees: list[Tree], points: np.ndarray) -> list[float]:
    return list(
        sum(
            index.total(points)
            for index in LeafIndex.covering([LeafBounds(tree) for tree in trees])
        )
    )


def shapley_by_permutations(tree: Tree, point) -> np.ndarray:
    effects = np.zeros(len(point))
    for order in permutations(range(len(point))):
        effects[list(order)] += np.diff(
            [
                expected_value(tree, point, order[:size])
                for size in range(len(point) + 1)
            ]
        )
    return effects / math.factorial(len(point))


@pytest.mark.parametrize(
    ("features", "depth"), [(1, 0), (1, 3), (3, 6), (4, 5), (5, 4)]
)
def test_tree_predictions_pruning_and_shap_values_match_reference(features, depth):
    rng = np.random.default_rng(features + depth)
    for _ in range(4):
        tree = generate_random_tree(rng, features, depth)
        points = rng.integers(-3, 4, (12, features)).astype(float)
        all_features = range(features)
        assert predict([tree], points) == [
            expected_value(tree, point, all_features) for point in points
        ]
        assert predict([tree.cut(2)], points) == [
            expected_value(tree, point, all_features, 0, 2) for point in points
        ]
        expected = [shapley_by_permutations(tree, point) for point in points]
        np.testing.assert_allclose(
            TreeExplainer(tree).effects(points), expected, atol=1e-12
        )


def test_deep_trees_spanning_multiple_leaf_indexes_match_reference():
    rng = np.random.default_rng(9)
    trees = [generate_random_tree(rng, 12, 11) for _ in range(30)]
    points = rng.integers(-3, 4, (600, 12)).astype(float)
    assert len(LeafIndex.covering([LeafBounds(tree) for tree in trees])) > 1
    expected = [
        sum(expected_value(tree, point, range(12)) for tree in trees)
        for point in points
    ]
    assert predict(trees, points) == pytest.approx(expected, abs=1e-12)
    reconstructed = sum(
        tree.value[0] + TreeExplainer(tree).effects(points).sum(axis=1)
        for tree in trees
    )
    assert list(reconstructed) == pytest.approx(expected, abs=1e-10)


def test_explainer_peak_memory_is_bounded_for_large_forest():
    rng = np.random.default_rng(3)
    tree = generate_random_tree(rng, 26, 10, branching=1)
    points = rng.normal(size=(40, 26))
    tracemalloc.start()
    explainers = [TreeExplainer(tree) for _ in range(100)]
    for explainer in explainers:
        explainer.effects(points)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(tree.value) == 2047 and peak_bytes < 100 * 2**20


def test_explainer_reuses_computation_across_distinct_rows(monkeypatch):
    rng = np.random.default_rng(4)
    tree = generate_random_tree(rng, 26, 6, branching=1)
    points = rng.uniform(-3, 3, (50_000, 26))
    original_solve = TreeExplainer._solve
    batch_sizes = []
    monkeypatch.setattr(
        TreeExplainer,
        "_solve",
        lambda *args: batch_sizes.append(args[-1].shape[1]) or original_solve(*args),
    )
    effects = TreeExplainer(tree).effects(points)
    np.testing.assert_allclose(
        tree.value[0] + effects.sum(axis=1), predict([tree], points), atol=1e-12
    )
    assert sum(batch_sizes) < len(points) / 4


def test_explainer_handles_deep_paths_and_gives_unused_features_zero_effect():
    rng, nodes = np.random.default_rng(5), []
    for level in range(100):
        leaf = 2 * level + 1
        nodes.append((level % 3, float(level), leaf, leaf + 1, 101 - level, 0.0))
        nodes.append((0, 0.0, leaf, leaf, 1, rng.random()))
    tree = Tree(*map(np.array, zip(*nodes, (0, 0.0, 200, 200, 1, 1.0))))
    points = np.vstack(
        [rng.integers(0, upper_bound, (6, 4)) for upper_bound in (10, 110)]
    ).astype(float)
    effects = TreeExplainer(tree).effects(points)
    np.testing.assert_allclose(
        effects, [shapley_by_permutations(tree, point) for point in points], atol=1e-12
    )
    assert not effects[:, 3].any()


def test_shap_values_match_reference_with_nulls_duplicates_and_extreme_values(spark):
    rng = np.random.default_rng(6)
    feature_names = ("total_transactions", "total_amount", "value_mean")
    trees = tuple(
        generate_random_tree(rng, 3, depth, branching=1) for depth in (0, 1, 6)
    )
    model = Model("forest", tuple(map(Term, feature_names)), trees=trees)
    rows = [
        (None, 5.0, 5.0),
        ("", None, None),
        ("nan", NAN, 2.0),
        ("huge", -math.inf, 1e300),
    ]
    rows += [("twice", 1.0, 1.0)] * 2
    ledger_df = create_df(
        spark, rows, "customer_id string, amount double, txn_value double"
    ).to(schemas.TRANSACTIONS)
    points = {
        "": (1, 0, 0),
        "nan": (1, 0, 2),
        "huge": (1, -math.inf, 1e300),
        "twice": (2, 2, 1),
    }
    expected = [
        (key, *np.mean([shapley_by_permutations(t, point) for t in trees], 0))
        for key, point in points.items()
    ]
    effects_df = scoring.explain(
        customers.wide_features(ledger_df), model, "customer_id"
    )
    assert_rows(
        effects_df.select("customer_id", *(f"{name}_effect" for name in feature_names)),
        expected,
    )
    empty_df = scoring.explain(
        customers.wide_features(ledger_df.filter(col("customer_id").isNull())), model
    )
    assert scoring.rank_risk_drivers(empty_df, feature_names).isEmpty()


def test_reloaded_models_preserve_scores_and_have_additive_effects(spark, tmp_path):
    rng = np.random.default_rng(0)
    terms = (
        Term("x", None, 2.0, 1.0, 0.5, -0.7),
        Term("kind", "it's", 1.0, 0.25, 2.0, 0.3),
        Term("y", weight=1e-7),
    )
    models = (
        Model(
            "forest",
            terms,
            trees=tuple(generate_random_tree(rng, 3, depth) for depth in (0, 4, 7)),
        ),
        Model("linear", terms, intercept=0.25),
    )
    rows = [
        (x, kind, 3) for x in (None, NAN, -1.0, 1.5, 1e6) for kind in (None, "it's", "")
    ]
    df = create_df(spark, rows, "x double, kind string, y int")
    save_models(spark, str(tmp_path), *models)
    for model in models:
        loaded = load_model(spark, str(tmp_path), "absent", model.name)
        for original_score, loaded_score, effects in df.select(
            model.output(), loaded.output(), loaded.effects()
        ).collect():
            assert (
                original_score
                == loaded_score
                == pytest.approx(loaded.base_value() + sum(effects))
            )
    with pytest.raises(ModelNotFoundError, match="absent"):
        load_model(spark, str(tmp_path), "absent")


def test_decision_rules_at_boundary_values(spark):
    probability = risk.logistic(col("log_odds"))
    decisions_df = create_df(
        spark, [(-1e300,), (0.0,), (0.001,), (1e300,)], "log_odds double"
    ).select(
        F.round(probability, 3),
        risk.credit_score(probability),
        risk.risk_category(probability),
    )
    expected = [
        (0.0, 850, "Low Risk"),
        (0.5, 575, "Low Risk"),
        (0.5, 574, "High Risk"),
        (1.0, 300, "High Risk"),
    ]
    assert_rows(decisions_df, expected)


@pytest.fixture
def train(spark):
    rows = [
        (1.0, 0.1, None, "b", 10),
        (2.0, 0.1, None, "a", 9),
        (3.0, 0.1, NAN, None, None),
        (10.0, NAN, None, None, None),
        (None, 0.1, None, None, None),
    ]
    return create_df(
        spark, rows, "x double, same double, gaps double, kind string, code int"
    )


def test_transformers_fit_exact_values_and_round_trip_through_save(
    spark, train, tmp_path
):
    cases = [
        (Imputer.fit_median(train, ["x", "gaps"]), Imputer({"x": 2.5, "gaps": None})),
        (
            Imputer.fit_most_frequent(train, ["kind", "code"]),
            Imputer({"kind": "a", "code": 9}),
        ),
        (
            Scaler.fit(train, ["code", "same"]),
            Scaler({"code": 9.5, "same": 0.1}, {"code": 0.5, "same": 1.0}),
        ),
        (OneHotEncoder.fit(train, ["kind"]), OneHotEncoder({"kind": ["a", "b"]})),
    ]
    for fitted, expected in cases:
        save_transformer(spark, str(tmp_path), fitted)
        assert load_transformer(spark, str(tmp_path), type(fitted)) == expected
    with pytest.raises(ModelNotFoundError, match="not a Scaler"):
        load_transformer(spark, str(tmp_path), Scaler)


def test_preprocessing_pipeline_imputes_scales_and_encodes(spark, train):
    model = Model("preparation", fit_terms(train, ["x", "same", "gaps"], ["kind"]))
    test_df = create_df(
        spark,
        [(NAN, 1.1, None), (3.7, None, "unseen")],
        "x double, same double, kind string",
    )
    stddev = np.std([1, 2, 3, 10, 2.5])
    assert_rows(
        test_df.select("kind", model.vector()),
        [(None, [-1.2 / stddev, 1.0, 1.0, 0.0]), ("unseen", [0.0] * 4)],
    )


def test_one_hot_encoder_handles_high_cardinality_and_enforces_category_limit(
    spark, monkeypatch
):
    df = spark.range(1000).select("id", format_string("%04d", "id").alias("kind"))
    encoded_rows = (
        df.transform(OneHotEncoder.fit(df, ["kind"]).apply).orderBy("id").collect()
    )
    assert np.array_equal([row["kind"] for row in encoded_rows], np.eye(1000))
    monkeypatch.setattr(preparation, "MAX_CATEGORIES", 999)
    with pytest.raises(ValueError, match="more than 999 categories"):
        OneHotEncoder.fit(df, ["kind"])


def test_reloaded_preprocessing_pipeline_produces_identical_vectors(
    spark, odd, tmp_path
):
    profiles_path = get_table_path(odd, "customer_profiles")
    original_df = jobs.prepare_vectors(spark, profiles_path, str(tmp_path / "first"))
    reloaded_df = jobs.prepare_vectors(
        spark,
        profiles_path,
        str(tmp_path / "again"),
        fitted=str(tmp_path / "first/fitted"),
    )
    assert sorted(reloaded_df.collect()) == sorted(original_df.collect())


def test_fitted_medians_are_reused_on_new_data(spark, tmp_path):
    def write_ledger(name: str, *amounts: float | None) -> str:
        records = [
            {"transaction_id": str(amount), "amount": amount} for amount in amounts
        ]
        return write_parquet(
            tmp_path / f"{name}.parquet", records, schemas.TRANSACTIONS
        )

    jobs.impute_amounts(spark, write_ledger("old", 1.0, 2.0), str(tmp_path / "first"))
    imputed_df = jobs.impute_amounts(
        spark,
        write_ledger("new", 70.0, None),
        f"{tmp_path}/out",
        f"{tmp_path}/first/fitted",
    )
    assert_rows(
        imputed_df.select("transaction_id", "amount"), [("70.0", 70.0), ("None", 1.5)]
    )
