"""Model scoring: risk probabilities, loan decisions, feature attributions and model comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.functions import risk
from riskloom.functions.values import array_literal, number, quoted
from riskloom.models.model import Model
from riskloom.operators import requests, screening
from riskloom.settings import RFM, UNSTAGED

PREDICTION_COLUMNS = ("risk_probability", "low_risk_probability", "risk_label")
DECISION_COLUMNS = (
    "risk_probability",
    "credit_score",
    "optimal_loan_amount",
    "risk_category",
)
LOCAL = "local"
# HTTP status codes for a successful prediction, an invalid request and an unavailable model.
OK, REJECTED, UNAVAILABLE = 200, 422, 503


def with_risk(df: DataFrame, model: Model) -> DataFrame:
    """Add ``PREDICTION_COLUMNS`` and the model's name, version and ``provenance``."""
    probability = col("risk_probability")
    return df.withColumn("risk_probability", model.probability()).withColumns(
        {
            "low_risk_probability": 1 - probability,
            "risk_label": risk.risk_label(probability),
            "model_name": lit(model.name),
            "model_version": lit(model.version).cast("int"),
            "provenance": provenance(model),
        }
    )


def provenance(model: Model) -> Column:
    """Build a struct of the model version, source stage and preprocessing version; all ``local`` for a local model."""
    version = LOCAL if model.version is None else str(model.version)
    metadata = {
        "model_version": version,
        "chosen_from": (
            "unstaged" if model.stage == UNSTAGED else (model.stage or LOCAL).lower()
        ),
        "preparation_version": str(model.preparation_version or version),
    }
    return struct(*(lit(value).alias(name) for name, value in metadata.items()))


def compute_credit_scores(customers: DataFrame, model: Model) -> DataFrame:
    """Return each customer's risk probability, credit score and high-risk flag, with the model version."""
    probability = col("risk_probability")
    return with_risk(customers, model).select(
        "customer_id",
        probability,
        risk.credit_score(probability).alias("credit_score"),
        risk.is_high_risk(probability).alias("is_high_risk"),
        "model_version",
    )


def with_loan_decision(
    df: DataFrame, risk_model: Model, amount_model: Model
) -> DataFrame:
    """Add ``DECISION_COLUMNS`` to rows with the 26 loan features. High-risk rows get a loan amount of 0."""
    probability = col("risk_probability")
    return df.withColumn("risk_probability", risk_model.probability()).withColumns(
        {
            "credit_score": risk.credit_score(probability),
            "optimal_loan_amount": when(risk.is_high_risk(probability), 0.0).otherwise(
                amount_model.output()
            ),
            "risk_category": risk.risk_category(probability),
        }
    )


def score_request_items(distinct_requests: DataFrame, model: Model) -> DataFrame:
    """Validate requests and return one scored row per accepted item, plus one row per rejected request."""
    return with_risk(
        requests.explode_request_items(
            requests.validate_score_payloads(distinct_requests)
        ),
        model,
    )


def build_score_responses(score_requests: DataFrame, model: Model | None) -> DataFrame:
    """Build one response per distinct request: a status code and, on success, predictions and model provenance.

    Rejected requests include their ``violations``. Items are scored and regrouped without a second shuffle.
    """
    dedup_cols = requests.get_dedup_columns(score_requests)
    is_rejected = col(screening.STATUS) == screening.REJECTED
    validated_df = requests.validate_score_payloads(
        score_requests.dropDuplicates(dedup_cols)
    )
    items_df = validated_df.select(
        "*", posexplode_outer("items").alias("item_no", "item")
    ).select("*", "item.*")
    probability = model.probability() if model else lit(None).cast("double")
    grouped_df = (
        items_df.withColumn(
            "answer", struct("item_no", probability.alias("probability"))
        )
        .groupBy("request_id", "received_at", screening.STATUS, screening.REJECTION)
        .agg(sort_array(collect_list("answer"))["probability"].alias("risks"))
    )
    status = when(is_rejected, REJECTED).otherwise(OK if model else UNAVAILABLE)
    source_model = model or Model("", ())
    prediction = struct(
        col("risks").alias("risk_probabilities"),
        transform("risks", risk.risk_label).alias("risk_labels"),
        lit(source_model.name).alias("model_name"),
    )
    payload = {
        "answer": when(status == OK, prediction),
        "provenance": when(status == OK, provenance(source_model)),
    }
    rejection_cols = (
        f"{screening.REJECTION}.{name}" for name in ("violations", *dedup_cols[1:])
    )
    return grouped_df.withColumns(payload).select(
        "request_id",
        "received_at",
        status.alias("status_code"),
        "answer.*",
        "provenance.*",
        *rejection_cols,
    )


def decide_loan_requests(
    loan_requests: DataFrame, risk_model: Model, amount_model: Model
) -> DataFrame:
    """Validate loan requests and return accepted ones with their decisions, along with rejected ones."""
    decisions_df = with_loan_decision(
        requests.validate_loan_requests(loan_requests), risk_model, amount_model
    )
    return decisions_df.select(
        "request_id",
        "received_at",
        "customer_id",
        *DECISION_COLUMNS,
        screening.STATUS,
        screening.REJECTION,
    )


def explain(df: DataFrame, model: Model, *passthrough_cols: str) -> DataFrame:
    """Decompose each prediction into a base value and one ``<term>_effect`` per model input.

    These sum to ``explained_value``. ``effect_scale`` gives the unit: probability for a random forest, or
    log odds for logistic regression.
    """
    explained_df = df.select(
        *passthrough_cols,
        model.output().alias("explained_value"),
        model.effects().alias("effects"),
    )
    probability = (
        col("explained_value") if model.trees else risk.logistic(col("explained_value"))
    )
    return explained_df.select(
        *passthrough_cols,
        probability.alias("risk_probability"),
        risk.credit_score(probability).alias("credit_score"),
        lit("probability" if model.trees else "log_odds").alias("effect_scale"),
        "explained_value",
        lit(model.base_value()).alias("base_value"),
        *(
            col("effects")[index].alias(f"{term.label}_effect")
            for index, term in enumerate(model.terms)
        ),
    )


def rank_risk_drivers(explained_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by mean absolute effect within each risk category, given the output of ``explain``.

    A row's main reason is the feature with the largest positive effect, if any. Ties are broken by feature name.
    """
    feature_names = sorted(features)
    effect = col("effect")
    max_effect = array_max("effects")
    effects_df = explained_df.withColumn(
        "effects", array(*(quoted(f"{name}_effect") for name in feature_names))
    ).select(
        risk.risk_category(col("risk_probability")).alias("risk_category"),
        when(max_effect > 0, array_position("effects", max_effect) - 1).alias(
            "main_reason"
        ),
        "effects",
    )
    rank_window = Window.partitionBy("risk_category").orderBy(
        desc("mean_abs_effect"), "feature"
    )
    return (
        effects_df.select(
            "risk_category",
            "main_reason",
            posexplode("effects").alias("feature", "effect"),
        )
        .groupBy("risk_category", "feature")
        .agg(
            count("*").alias("customers"),
            avg(effect).alias("mean_effect"),
            avg(F.abs(effect)).alias("mean_abs_effect"),
            count_if(col("main_reason") == col("feature")).alias("main_reason_for"),
        )
        .withColumn(
            "feature", array_literal(feature_names, "array<string>")[col("feature")]
        )
        .withColumn("rank_no", row_number().over(rank_window))
    )


def validate_and_score_portfolio(rfm: DataFrame, model: Model) -> DataFrame:
    """Score customers, marking as rejected those whose RFM fails the scoring service's validation rules."""

    def check_field(name: str, minimum: float) -> Column:
        return when(number(name).isNull(), f"{name} missing").when(
            number(name) < minimum, f"{name} too_small"
        )

    violations = array(
        *(
            check_field(field.lower(), minimum)
            for field, minimum in requests.FIELD_MINIMUMS.items()
        )
    )
    scored_df = with_risk(rfm, model).withColumn("reasons", array_compact(violations))
    validation_cols = screening.build_validation_columns(
        array_size("reasons") > 0, struct("customer_id", *RFM, "reasons")
    )
    return scored_df.select(
        "customer_id", *RFM, "risk_probability", "risk_label", *validation_cols
    )


def summarise_portfolio(scored_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return one row with total, rejected, scored and high-risk counts, high-risk share and mean probability."""
    portfolio_df = scored_df.unionByName(
        quarantine_df.select("customer_id"), allowMissingColumns=True
    )
    return portfolio_df.agg(
        count("*").alias("customers"),
        count_if(isnull("risk_label")).alias("rejected"),
        count("risk_label").alias("scored"),
        count_if(col("risk_label") == 1).alias("high_risk"),
        avg("risk_label").alias("high_risk_share"),
        avg("risk_probability").alias("mean_probability"),
    )


def compute_migration_matrix(
    before_df: DataFrame, after_df: DataFrame, model: Model
) -> DataFrame:
    """Count customers by old and new risk category, using ``Absent`` for those missing from a snapshot."""
    old_df = before_df.select("customer_id", model.probability().alias("old"))
    new_df = after_df.select("customer_id", model.probability().alias("new"))
    categories = [
        coalesce(risk.risk_category(col(side)), lit("Absent")).alias(f"{side}_category")
        for side in ("old", "new")
    ]
    return (
        old_df.join(new_df, "customer_id", "full")
        .groupBy(*categories)
        .agg(
            count("*").alias("customers"),
            avg(col("new") - col("old")).alias("mean_change"),
        )
    )


def compare_models(
    customers: DataFrame, champion: Model, challengers: Sequence[Model]
) -> DataFrame:
    """Compare each model's predictions with the champion's, scoring with all models in a single pass."""
    models = [champion, *challengers]
    scored_df = customers.select(
        [model.probability().alias(f"p{index}") for index, model in enumerate(models)]
    )
    champion_is_high_risk = risk.is_high_risk(col("p0"))
    summaries = []
    for model, probability in zip(models, map(col, scored_df.columns)):
        is_high_risk = risk.is_high_risk(probability)
        summaries.append(
            struct(
                lit(model.name).alias("model_name"),
                lit(model.version).cast("int").alias("model_version"),
                count("*").alias("customers"),
                count_if(is_high_risk).alias("high_risk"),
                count_if(is_high_risk & ~champion_is_high_risk).alias("newly_high"),
                count_if(~is_high_risk & champion_is_high_risk).alias("newly_low"),
                avg(F.abs(probability - col("p0"))).alias("mean_abs_gap"),
            )
        )
    return scored_df.agg(array(*summaries).alias("lines")).select(inline("lines"))
