"""Test fitted models on held-out data, against exact solutions, and after a save/load round trip."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom import schemas, settings
from riskloom.functions.risk import has_valid_label
from riskloom.jobs import fitting, scoring, training, tuning
from riskloom.jobs.registry import promote_finished_runs, promote_model
from riskloom.models import learners
from riskloom.models.model import Term
from riskloom.operators import customers, versions
from riskloom.plans.scoring_sql import ACCEPTED_REQUEST_ITEMS
from riskloom.sources.data_folder import get_table_path, read
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import load_model
from riskloom.sources.tables import Table
from tests.support import (
    QUERIES,
    assert_matches_sql,
    assert_rows,
    compute_pairwise_auc,
    stop_before_commit,
    write_parquet,
)

RFM_FEATURES = list(settings.RFM)


def compute_expected_probabilities(
    features_pdf: pd.DataFrame, labels: pd.Series, is_train: pd.Series
) -> np.ndarray:
    """Predict at the exact minimum of summed log loss + 0.5 * ||weights||^2, using imputed and scaled features."""
    imputed_pdf = features_pdf.fillna(features_pdf[is_train].median())
    x = (
        (
            (imputed_pdf - imputed_pdf[is_train].mean())
            / imputed_pdf[is_train].std(ddof=0)
        )
        .assign(intercept=1.0)
        .to_numpy()
    )
    penalty = np.diag([1.0] * features_pdf.shape[1] + [0.0])
    weights = np.zeros(x.shape[1])
    x_train = x[is_train]
    y = labels[is_train].to_numpy()
    for _ in range(50):
        p = (1 + np.tanh(x_train @ weights / 2)) / 2
        weights -= np.linalg.solve(
            x_train.T * (p * (1 - p)) @ x_train + penalty,
            x_train.T @ (p - y) + penalty @ weights,
        )
    return (1 + np.tanh(x @ weights / 2)) / 2


def assert_stratified(pdf: pd.DataFrame, label_col: str) -> None:
    test_pdf = pdf[pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(pdf) / 5)
    assert abs(test_pdf[label_col].sum() - len(test_pdf) * pdf[label_col].mean()) < 1


def assert_reloaded_scores_match(
    spark, output, model_name, features_df, scores_df
) -> None:
    join_key = scores_df.columns[0]
    model = load_model(spark, f"{output}/models", model_name)
    rescored_df = (
        features_df.join(scores_df, join_key, "left_semi")
        .select(join_key, model.probability())
        .distinct()
    )
    assert sorted(rescored_df.collect()) == sorted(scores_df.collect())


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_logistic_model_matches_exact_solution(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    profiles_df = read(spark, data_dir, "customer_profiles")
    scores_df = fitting.fit_logistic(
        spark, get_table_path(data_dir, "customer_profiles"), str(tmp_path)
    )
    pdf = profiles_df.join(scores_df, "customer_id").toPandas()
    expected = compute_expected_probabilities(
        pdf[RFM_FEATURES], pdf.risk_label, pdf.risk_label.isin([0, 1])
    )
    assert len(pdf) == profiles_df.count()
    np.testing.assert_allclose(pdf.risk_probability, expected, atol=1e-9)
    assert pdf.predicted_label.astype(bool).equals(pdf.risk_probability > 0.5)
    assert_reloaded_scores_match(
        spark,
        tmp_path,
        "logistic_regression",
        profiles_df,
        scores_df.drop("predicted_label"),
    )


def test_logistic_model_requires_both_classes(spark, tmp_path):
    records = [
        {"customer_id": str(i), "recency": float(i), "risk_label": 0} for i in range(3)
    ]
    with pytest.raises(ValueError, match="both risk_label 0 and 1"):
        fitting.fit_logistic(
            spark,
            write_parquet(tmp_path / "p.parquet", records, schemas.PROFILES),
            str(tmp_path),
        )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (fitting.fit_forest, settings.RANDOM_FOREST),
        (fitting.fit_profile_risk, settings.PROFILE_RISK),
    ],
)
def test_profile_forest_holdout_auc_meets_recency_baseline(
    spark, medium, tmp_path, job, name
):
    profiles_df = read(spark, medium, "customer_profiles")
    scores_df = job(spark, get_table_path(medium, "customer_profiles"), str(tmp_path))
    pdf = scores_df.join(
        profiles_df.select("customer_id", "recency"), "customer_id"
    ).toPandas()
    assert pdf.risk_probability.between(0, 1).all()
    assert (pdf.split == "unlabelled").equals(pdf.risk_label.isna())
    assert_stratified(pdf[pdf.split != "unlabelled"], "risk_label")
    test_pdf = pdf[pdf.split == "test"]
    baseline_auc = compute_pairwise_auc(
        test_pdf.recency.fillna(pdf.recency.median()), test_pdf.risk_label
    )
    assert (
        compute_pairwise_auc(test_pdf.risk_probability, test_pdf.risk_label)
        > baseline_auc - 0.01
    )
    assert_reloaded_scores_match(
        spark,
        tmp_path,
        name,
        profiles_df,
        scores_df.select("customer_id", "risk_probability"),
    )


def test_forest_is_independent_of_partitioning_and_importances_match_trees(
    spark, small, tmp_path
):
    repartitioned_path = str(tmp_path / "profiles.parquet")
    read(spark, small, "customer_profiles").repartition(5).sortWithinPartitions(
        "monetary"
    ).write.parquet(repartitioned_path)
    scores_df = fitting.fit_forest(spark, repartitioned_path, str(tmp_path / "out"))
    assert sorted(scores_df.collect()) == sorted(
        QUERIES["fit_random_forest"](spark, small).collect()
    )
    registry_dir = str(tmp_path / "registry")
    promote_model(
        spark, str(tmp_path / "out/models"), settings.RANDOM_FOREST, registry_dir
    )
    importances_df = QUERIES["forest_feature_importance"](spark, registry_dir).select(
        "feature", "importance"
    )
    assert_rows(importances_df, zip(RFM_FEATURES, scores_df.first()["importances"]))


def test_held_out_rows_do_not_leak_into_preprocessing(spark, odd, tmp_path):
    scores_df = fitting.fit_profile_risk(
        spark, get_table_path(odd, "customer_profiles"), str(tmp_path)
    )
    train_pdf = (
        read(spark, odd, "customer_profiles")
        .join(scores_df.where("split = 'train'"), "customer_id")
        .toPandas()
    )
    terms = {
        term.label: term
        for term in load_model(spark, f"{tmp_path}/models", settings.PROFILE_RISK).terms
    }
    assert terms["recency"].center == pytest.approx(
        train_pdf.recency.fillna(train_pdf.recency.median()).mean()
    )
    assert "channel_id=unseen" not in terms
    assert scores_df.toPandas().risk_probability.between(0, 1).all()


def test_forest_on_constant_features_predicts_base_rate(spark, tiny):
    labelled_df = (
        read(spark, tiny, "customer_profiles")
        .where(has_valid_label())
        .fillna({"transaction_year": 2023})
    )
    model, importances = learners.fit_forest(
        labelled_df, (Term("transaction_year"),), "risk_label", "flat"
    )
    pdf = labelled_df.select("risk_label", model.probability().alias("p")).toPandas()
    assert importances == {"transaction_year": 0.0}
    assert pdf.p.unique() == pytest.approx([pdf.risk_label.mean()], abs=0.03)


def test_fitted_loan_models_meet_baselines_and_support_loan_decisions(
    spark, medium, tiny, tmp_path
):
    input_paths = get_table_path(medium, "wallet_txns"), get_table_path(
        medium, "customer_profiles"
    )
    risks_pdf = fitting.fit_wide_risk(
        spark, *input_paths, str(tmp_path / settings.WIDE_RISK)
    ).toPandas()
    assert_stratified(risks_pdf, "risk_label")
    test_pdf = risks_pdf[risks_pdf.split == "test"]
    baseline_auc = compute_pairwise_auc(
        -test_pdf.total_transactions, test_pdf.risk_label
    )
    assert (
        compute_pairwise_auc(test_pdf.risk_probability, test_pdf.risk_label)
        > baseline_auc - 0.01
    )

    amounts_pdf = fitting.fit_loan_amount(
        spark, *input_paths, str(tmp_path / settings.LOAN_AMOUNT)
    ).toPandas()
    test_pdf = amounts_pdf[amounts_pdf.split == "test"]
    median = amounts_pdf[amounts_pdf.split == "train"].loan_amount.median()
    assert len(test_pdf) == math.ceil(len(amounts_pdf) / 5)
    assert (test_pdf.predicted_amount - test_pdf.loan_amount).abs().mean() < 0.85 * (
        median - test_pdf.loan_amount
    ).abs().mean()

    registry_dir = str(tmp_path / "registry")
    for name in (settings.WIDE_RISK, settings.LOAN_AMOUNT):
        promote_model(spark, str(tmp_path / name / "models"), name, registry_dir)
    offers_pdf = scoring.offer_loans(
        spark, input_paths[0], registry_dir, str(tmp_path / "offers")
    ).toPandas()
    joined_pdf = offers_pdf.merge(
        risks_pdf, on="customer_id", suffixes=("", "_fitted")
    ).merge(amounts_pdf, on="customer_id")
    assert joined_pdf.risk_probability.equals(joined_pdf.risk_probability_fitted)
    assert joined_pdf.optimal_loan_amount.equals(
        joined_pdf.predicted_amount.where(joined_pdf.risk_probability <= 0.5, 0.0)
    )

    explanations_pdf = scoring.explain_loans(
        spark,
        get_table_path(tiny, "loan_requests"),
        registry_dir,
        str(tmp_path / "why"),
    ).toPandas()
    assert set(explanations_pdf.effect_scale) == {"probability"}
    total = explanations_pdf.base_value + explanations_pdf.filter(regex="_effect$").sum(
        axis=1
    )
    np.testing.assert_allclose(total, explanations_pdf.risk_probability, atol=1e-12)


def test_fraud_model_has_high_recall_and_low_false_positive_rate(
    spark, medium, tmp_path
):
    transactions_df = read(spark, medium, "wallet_txns")
    scores_df = fitting.fit_fraud(
        spark, get_table_path(medium, "wallet_txns"), str(tmp_path)
    )
    pdf = scores_df.join(
        transactions_df.select("transaction_id", "txn_value").distinct(),
        "transaction_id",
    ).toPandas()
    assert pdf.transaction_id.is_unique and pdf.fraud_score.between(0, 1).all()
    assert_stratified(pdf, "fraud_result")
    test_pdf = pdf[pdf.split == "test"]
    positive_rate_by_label = (
        (test_pdf.fraud_score > 0.5).groupby(test_pdf.fraud_result).mean()
    )
    assert positive_rate_by_label[1] > 0.7 and positive_rate_by_label[0] < 0.25
    baseline_auc = compute_pairwise_auc(
        test_pdf.txn_value.fillna(pdf.txn_value.median()), test_pdf.fraud_result
    )
    assert (
        compute_pairwise_auc(test_pdf.fraud_score, test_pdf.fraud_result)
        > baseline_auc - 0.02
    )
    fraudulent_df = scores_df.where("fraud_result = 1").select(
        "transaction_id", "fraud_score"
    )
    assert_reloaded_scores_match(
        spark, tmp_path, settings.FRAUD, transactions_df, fraudulent_df
    )


def test_fraud_model_learns_rare_provider_weight_regardless_of_partitioning(
    spark, tmp_path
):
    providers = [rank for rank in range(1, 15) for _ in range(100 - 5 * rank)]
    records = [
        {
            "transaction_id": str(i),
            "provider_id": f"p{rank}",
            "amount": i % 7,
            "fraud_result": int(rank == 12),
        }
        for i, rank in enumerate(providers)
    ]
    input_path = write_parquet(
        tmp_path / "ledger.parquet", records, schemas.TRANSACTIONS
    )
    scores_df = fitting.fit_fraud(spark, input_path, str(tmp_path / "out"))
    top_term = max(
        load_model(spark, f"{tmp_path}/out/models", settings.FRAUD).terms,
        key=lambda term: term.weight,
    )
    assert top_term.label == "provider_id=p12"
    assert scores_df.where("int(fraud_score > 0.5) <> fraud_result").isEmpty()
    spark.read.parquet(input_path).repartition(5).write.parquet(
        repartitioned_path := str(tmp_path / "relaid")
    )
    assert_rows(
        fitting.fit_fraud(spark, repartitioned_path, str(tmp_path / "again")), scores_df
    )


@pytest.mark.parametrize(
    "name", ["fit_fraud_classifier", "fit_wide_risk_model", "fit_loan_amount_model"]
)
def test_predictions_are_finite_for_edge_case_rows(spark, odd, name):
    pdf = QUERIES[name](spark, odd).toPandas()
    assert len(pdf) > 0 and np.isfinite(pdf.iloc[:, -1]).all()


def test_tuning_logs_every_trial_and_saves_best_model(spark, small, tmp_path):
    trials_pdf = tuning.tune_forest(
        spark, get_table_path(small, "customer_profiles"), str(tmp_path)
    ).toPandas()
    labelled_pdf = (
        read(spark, small, "customer_profiles").where(has_valid_label()).toPandas()
    )
    baseline_auc = compute_pairwise_auc(
        labelled_pdf.recency.fillna(labelled_pdf.recency.median()),
        labelled_pdf.risk_label,
    )
    assert sorted(zip(trials_pdf.n_trees, trials_pdf.max_depth)) == [
        (50, 5),
        (50, 10),
        (100, 5),
        (100, 10),
    ]
    assert (trials_pdf.customers == len(labelled_pdf)).all() and (
        trials_pdf.mean_auc > baseline_auc - 0.03
    ).all()
    assert list(trials_pdf.mean_auc) == pytest.approx(
        [np.mean(aucs) for aucs in trials_pdf.fold_aucs]
    )
    [best] = trials_pdf[trials_pdf.is_best].itertuples()
    assert best.mean_auc == trials_pdf.mean_auc.max()
    model = load_model(spark, f"{tmp_path}/models", settings.RANDOM_FOREST)
    assert (
        len(model.trees) == best.n_trees
        and max(len(tree.levels()) for tree in model.trees) <= best.max_depth + 1
    )
    metrics_df = (
        Registry(spark, f"{tmp_path}/registry")
        .run_log()
        .where("entry_key = 'cv_roc_auc'")
    )
    assert_rows(metrics_df.select("entry_value"), zip(trials_pdf.mean_auc))


def test_tuning_fits_sequentially_with_same_results_when_cache_is_limited(
    spark, tmp_path, monkeypatch
):
    # The customer records are synthetic.
    records = [
        {
            "customer_id": f"c{i}",
            **dict(zip(RFM_FEATURES, features)),
            "risk_label": int(features[0] + noise > 0),
        }
        for i, (noise, *features) in enumerate(
            np.random.default_rng(3).normal(size=(300, 4)).tolist()
        )
    ]
    profiles_path = write_parquet(tmp_path / "p.parquet", records, schemas.PROFILES)
    original_fit_forest = learners.fit_forest
    active_fits = []
    concurrency_levels = []

    def fit_and_track_concurrency(*args):
        active_fits.append(args)
        concurrency_levels.append(len(active_fits))
        result = original_fit_forest(*args)
        active_fits.pop()
        return result

    def run_tuning(output: str) -> tuple[list, list]:
        trials_df = tuning.tune_forest(
            spark, profiles_path, output, tree_counts=(2, 4), depths=(2, 3)
        )
        model = load_model(spark, f"{output}/models", settings.RANDOM_FOREST)
        return sorted(trials_df.collect()), [
            (tree.feature.tolist(), tree.value.tolist()) for tree in model.trees
        ]

    parallel_result = run_tuning(str(tmp_path / "roomy"))
    monkeypatch.setattr(learners, "FOREST_CACHE_BYTES_PER_CORE", 1)
    monkeypatch.setattr(learners, "fit_forest", fit_and_track_concurrency)
    assert run_tuning(str(tmp_path / "tight")) == parallel_result
    assert concurrency_levels == [1] * (tuning.NUM_FOLDS + 1)


@pytest.fixture(scope="module")
def run_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="module")
def trained(spark, small, run_folder) -> pd.DataFrame:
    return training.train_risk_models(
        spark, get_table_path(small, "wallet_txns"), run_folder
    ).toPandas()


@pytest.fixture(scope="module")
def registry(spark, run_folder, trained) -> Registry:
    return Registry(spark, f"{run_folder}/registry")


def test_both_models_learn_proxy_label(trained):
    assert_stratified(trained, "risk_label")
    expected = compute_expected_probabilities(
        trained[RFM_FEATURES], trained.risk_label, trained.split == "train"
    )
    np.testing.assert_allclose(trained.lr_probability, expected, atol=1e-8)
    test_pdf = trained[trained.split == "test"]
    [(lr_auc, rf_auc, best_model)] = (
        trained[["lr_auc", "rf_auc", "best_model"]].drop_duplicates().to_numpy()
    )
    assert (
        lr_auc
        == pytest.approx(
            compute_pairwise_auc(test_pdf.lr_probability, test_pdf.risk_label)
        )
        and lr_auc > 0.88
    )
    assert (
        rf_auc
        == pytest.approx(
            compute_pairwise_auc(test_pdf.rf_probability, test_pdf.risk_label)
        )
        and rf_auc > 0.95
    )
    assert best_model == ("random_forest" if rf_auc > lr_auc else "logistic_regression")


def test_run_is_logged_and_best_model_is_served(spark, small, trained, registry):
    [run] = versions.compare_runs(registry.run_log()).collect()
    assert (run["raw_data_rows"], run["n_customers"]) == (20_000, len(trained))
    assert run["best_model"] == trained.best_model[0]
    assert_rows(
        registry.versions().select("model_name", "model_version", "stage", "run_id"),
        [
            (name, 1, "Production", run["run_id"])
            for name in (run["best_model"], settings.PREPARATION)
        ],
    )
    serving_model = registry.load_serving()
    assert (
        registry.load(settings.PREPARATION).terms[0].center
        == serving_model.terms[0].center
    )
    rfm_df = customers.rfm(read(spark, small, "wallet_txns")).dropna()
    expected_scores = (
        trained.rf_probability if serving_model.trees else trained.lr_probability
    )
    assert_rows(
        rfm_df.select("customer_id", serving_model.probability()),
        zip(trained.customer_id, expected_scores),
    )


def test_performance_report_loads_unregistered_model_from_local_models(
    spark, run_folder, registry, tmp_path
):
    curves_df = scoring.report_model_performance(
        spark,
        f"{run_folder}/customers",
        registry.folder,
        str(tmp_path),
        local_models=f"{run_folder}/models",
    )
    auc_by_model = dict(curves_df.select("model_name", "auc").distinct().collect())
    assert auc_by_model == pytest.approx(
        {"logistic_regression": 1, "random_forest": 1}, abs=0.01
    )
    importances_df = Table(spark, str(tmp_path / "importances")).read()
    assert importances_df.where("rank_no = 1").first()["feature"] == "recency"


def test_interrupted_run_leaves_production_unchanged_and_can_be_promoted_later(
    spark, tiny, registry, tmp_path
):
    registry_copy = Registry(spark, str(tmp_path / "registry"))
    registry_copy.start_from(registry)
    with stop_before_commit("saved_models.parquet"):
        training.train_risk_models(
            spark, get_table_path(tiny, "wallet_txns"), str(tmp_path)
        )
    assert_rows(registry_copy.versions(), registry.versions())
    assert registry_copy.load_serving().version == 1
    [candidate] = versions.get_unregistered_winners(
        registry_copy.run_log(), registry_copy.versions()
    ).collect()
    promote_finished_runs(spark, registry_copy.folder, models=str(tmp_path / "models"))
    name = candidate["model_name"]
    assert (
        registry_copy.load(name).terms
        == load_model(spark, str(tmp_path / "models"), name).terms
    )


def test_retrained_model_predictions_match_nearest_cluster_labels(
    spark, small, trained, tmp_path
):
    input_paths = get_table_path(small, "wallet_txns"), get_table_path(
        small, "score_requests"
    )
    scores_df = training.retrain_and_answer(spark, *input_paths, str(tmp_path))
    assert_matches_sql(
        scores_df.select("request_id", "item_no", "received_at", *RFM_FEATURES),
        ACCEPTED_REQUEST_ITEMS,
        small,
    )
    retrained_df = Table(spark, f"{tmp_path}/customers").read()
    assert_rows(retrained_df, trained[retrained_df.columns].itertuples(index=False))
    items_pdf = scores_df.toPandas()
    centroids_pdf = trained.groupby("cluster")[[*RFM_FEATURES, "risk_label"]].mean()
    offsets = (
        items_pdf[RFM_FEATURES].to_numpy()[:, None]
        - centroids_pdf[RFM_FEATURES].to_numpy()
    ) / trained[RFM_FEATURES].std(ddof=0).to_numpy()
    expected = centroids_pdf.risk_label.to_numpy()[
        (offsets**2).sum(axis=2).argmin(axis=1)
    ]
    assert (items_pdf.risk_label == expected).mean() > 0.95
