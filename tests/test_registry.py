"""Tests for model resolution in jobs and version promotion between registry stages."""

import logging

import pytest

from riskloom import schemas
from riskloom.jobs import scoring
from riskloom.jobs.registry import promote_finished_runs, promote_model
from riskloom.models.model import Model, Term
from riskloom.settings import RISK_MODELS
from riskloom.sources.data_folder import get_table_path
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import ModelNotFoundError, save_models
from riskloom.sources.tables import Table
from riskloom.streaming.requests import stream_answers
from tests.support import QUERIES, assert_rows, stop_before_commit, write_parquet

TERMS = (Term("recency", weight=1.0),)


@pytest.fixture
def folder(tmp_path) -> str:
    stages_by_model = {
        "logistic_regression": ["Production", "Production", "None"],
        "unstaged": ["None", "None", "Staging"],
        "retired": ["Archived"],
    }
    records = [
        {
            "model_name": name,
            "model_version": version,
            "stage": stage,
            "intercept": 0.0,
            "terms": [vars(TERMS[0])],
        }
        for name, stages in stages_by_model.items()
        for version, stage in enumerate(stages, start=1)
    ]
    write_parquet(
        tmp_path / "registry/saved_models.parquet", records, schemas.MODEL_VERSIONS
    )
    return str(tmp_path / "registry")


def test_scoring_falls_back_to_unstaged_then_local_model(spark, tiny, folder, tmp_path):
    local_dir = str(tmp_path / "local")
    save_models(spark, local_dir, Model("retired", TERMS, intercept=1.0))

    def get_scoring_version(name: str, **options) -> int | None:
        paths = get_table_path(tiny, "customer_profiles"), folder, str(tmp_path / "out")
        return scoring.score_profiles(spark, *paths, name, **options).first()[
            "model_version"
        ]

    assert get_scoring_version("logistic_regression") == 2
    assert get_scoring_version("unstaged") == 2
    assert get_scoring_version("unstaged", stage="Staging") == 3
    assert get_scoring_version("retired", local_models=local_dir) is None
    with pytest.raises(
        ModelNotFoundError, match="no retired in stage Production or None"
    ):
        get_scoring_version("retired")
    assert_rows(
        QUERIES["resolve_serving_models"](spark, folder).drop("model_id"),
        [
            ("logistic_regression", "production", 2),
            ("unstaged", "unstaged", 2),
            ("retired", "local", None),
        ],
    )


def test_request_scoring_falls_back_to_logistic_model_and_quarantines_rejects(
    spark, odd, folder, tmp_path
):
    scores_df = scoring.answer_requests(
        spark, get_table_path(odd, "score_requests"), folder, str(tmp_path / "out")
    )
    assert_rows(
        scores_df.select("model_name", "model_version").distinct(),
        [("logistic_regression", 2)],
    )
    quarantine_df = Table(spark, str(tmp_path / "out")).quarantine()
    assert quarantine_df.columns == [*schemas.SCORE_REQUESTS.names, "violations"]
    assert (
        scores_df.select("request_id").distinct().count(),
        quarantine_df.count(),
    ) == (3, 21)


def test_missing_model_fails_loan_decisions_but_skips_performance_report(
    spark, tiny, folder, tmp_path, caplog
):
    output = tmp_path / "out"
    with pytest.raises(ModelNotFoundError, match="wide_risk"):
        scoring.decide_loans(
            spark, get_table_path(tiny, "loan_requests"), folder, str(output)
        )
    with caplog.at_level(logging.WARNING, "riskloom"):
        curves_df = scoring.report_model_performance(
            spark, get_table_path(tiny, "customer_profiles"), folder, str(output)
        )
    assert (
        curves_df.isEmpty()
        and "no random_forest" in caplog.text
        and not output.exists()
    )


def test_load_rejects_forest_over_node_limit(spark, tiny, monkeypatch):
    monkeypatch.setattr("riskloom.sources.registry.MAX_FOREST_NODES", 100)
    with pytest.raises(ValueError, match="at most 100 can be served"):
        Registry(spark, tiny).load("random_forest")


def test_promote_finished_runs_is_idempotent(spark, tiny, tmp_path):
    versions_df = promote_finished_runs(spark, tiny, str(tmp_path))
    assert_rows(promote_finished_runs(spark, tiny, str(tmp_path)), versions_df)
    assert versions_df.select("model_id").distinct().count() == versions_df.count()
    with pytest.raises(ModelNotFoundError, match="without its parameters"):
        Registry(spark, str(tmp_path)).load("random_forest")


def test_interrupted_promotion_can_be_retried(spark, tiny, tmp_path):
    source_registry = Registry(spark, tiny)
    registry = Registry(spark, str(tmp_path / "registry"))
    registry.start_from(source_registry)
    models_dir = str(tmp_path / "models")
    save_models(
        spark, models_dir, source_registry.load("random_forest").smaller_forest(7, 3)
    )
    with stop_before_commit("saved_models.parquet"):
        promote_model(spark, models_dir, "random_forest", registry.folder)
    assert len(registry.load("random_forest").trees) == 100
    for _ in range(2):
        versions_df = promote_model(spark, models_dir, "random_forest", registry.folder)
        assert_rows(
            versions_df.filter("model_name = 'random_forest'").select(
                "model_version", "stage"
            ),
            [(1, "Archived"), (2, "Archived"), (3, "Staging"), (4, "Production")],
        )
    assert len(registry.load("random_forest").trees) == 7


def test_scoring_stream_model_fallback_is_opt_in(spark, tiny, folder, tmp_path):
    paths = get_table_path(tiny, "score_requests"), folder, str(tmp_path / "out")
    with pytest.raises(
        ModelNotFoundError, match="no random_forest in stage Production"
    ):
        stream_answers(spark, *paths)
    assert (
        stream_answers(spark, *paths, model_names=RISK_MODELS).first()["model_name"]
        == "logistic_regression"
    )


def test_version_without_parameters_is_logged_and_skipped(spark, tmp_path, caplog):
    records = [
        {
            "model_name": "profile_risk",
            "model_version": 1,
            "stage": "None",
            "intercept": 0.0,
            "terms": [],
        },
        {
            "model_name": "profile_risk",
            "model_version": 2,
            "stage": "Production",
            "terms": [],
        },
    ]
    write_parquet(tmp_path / "saved_models.parquet", records, schemas.MODEL_VERSIONS)
    assert (
        Registry(spark, str(tmp_path))
        .load("profile_risk", stages=("Production", "None"))
        .version
        == 1
    )
    assert (
        "Version 2 of profile_risk is registered without its parameters" in caplog.text
    )


def test_responses_fall_back_to_local_model_or_return_503(spark, odd, tmp_path):
    empty_dir = tmp_path / "empty"
    local_dir = str(tmp_path / "local")
    empty_dir.mkdir()
    save_models(spark, local_dir, Model("logistic_regression", TERMS, intercept=1.0))
    args = (
        spark,
        str(empty_dir),
        get_table_path(odd, "score_requests"),
        str(tmp_path / "out"),
    )
    columns = ("status_code", "model_version", "chosen_from", "preparation_version")
    rejected = (422, None, None, None)
    for fallback, valid in (
        (None, (503, None, None, None)),
        (local_dir, (200, "local", "local", "local")),
    ):
        assert_rows(
            scoring.promote_and_respond(*args, fallback).select(*columns).distinct(),
            [rejected, valid],
        )
