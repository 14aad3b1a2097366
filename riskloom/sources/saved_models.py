"""Save and load models and fitted transformers as Parquet rows. Nothing is pickled, so any engine can read them."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from riskloom import schemas
from riskloom.models.model import Model, Term
from riskloom.models.trees import Tree
from riskloom.runtime import create_local_dataframe
from riskloom.sources.tables import Table

Step = TypeVar("Step")

_PARAMETERS_SCHEMA = schemas.struct(
    model_name=schemas.TEXT,
    run_id=schemas.TEXT,
    intercept=schemas.DOUBLE,
    terms=schemas.TERMS,
    centroids=schemas.CENTROIDS,
)
_STEP_SCHEMA = schemas.struct(step=schemas.TEXT, fitted=schemas.TEXT)


class ModelNotFoundError(LookupError):
    """Raised when no usable model exists at the requested location."""


def new_run_id() -> str:
    """Generate an ID that links the models and log entries of one training run."""
    return uuid.uuid4().hex


def save_models(
    spark: SparkSession, path: str, *models: Model, run_id: str | None = None
) -> DataFrame:
    """Atomically overwrite the models at ``path`` and return the stored rows."""
    return (
        Table(spark, path)
        .replace(build_model_rows(spark, *models, run_id=run_id))
        .read()
    )


def build_model_rows(
    spark: SparkSession, *models: Model, run_id: str | None = None
) -> DataFrame:
    """Build a DataFrame with one row per model, containing its parameters and ``trees``."""
    run_id = run_id or new_run_id()
    records = [
        {
            "model_name": model.name,
            "run_id": run_id,
            "intercept": model.intercept,
            "terms": [asdict(term) for term in model.terms],
            "centroids": model.centroids,
        }
        for model in models
    ]
    trees = _to_list_array([_encode_trees(model) for model in models])
    arrow_table = pa.Table.from_pylist(
        records, to_arrow_schema(_PARAMETERS_SCHEMA)
    ).append_column("trees", trees)
    schema = schemas.struct(
        **{field.name: field.dataType for field in _PARAMETERS_SCHEMA},
        trees=ArrayType(schemas.NODES),
    )
    return spark.createDataFrame(arrow_table, schema)


def load_model(spark: SparkSession, path: str, *names: str) -> Model:
    """Load the first of the named models that exists at ``path``."""
    table = Table(spark, path)
    for name in names if table.exists() else ():
        matches = table.read().where(col("model_name") == name).toArrow()
        if matches.num_rows:
            [record] = matches.drop_columns("trees").to_pylist()
            return decode_model(record, matches["trees"].combine_chunks().flatten())
    raise ModelNotFoundError(f"No model named {' or '.join(names)} was saved at {path}")


def decode_model(record: Mapping[str, Any], trees: pa.ListArray | None = None) -> Model:
    """Deserialise a model from its stored row and, for a forest, its per-tree node lists."""
    terms = tuple(Term(**term) for term in record["terms"])
    return Model(
        name=record["model_name"],
        terms=terms,
        intercept=record["intercept"],
        trees=_decode_trees(trees, terms) if trees else (),
        centroids=record["centroids"],
        version=record.get("model_version"),
        stage=record.get("stage"),
        run_id=record["run_id"],
    )


def _to_list_array(arrays: Sequence[pa.Array]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]).tolist(), pa.concat_arrays(arrays)
    )


def _encode_trees(model: Model) -> pa.ListArray:
    nodes_type = to_arrow_schema(schemas.FOREST_TREES).field("nodes").type
    feature_names = pa.array([term.label for term in model.terms], pa.string())

    def encode_nodes(tree: Tree) -> pa.StructArray:
        is_leaf = ~tree.is_split
        positives = np.rint(tree.value * tree.samples)
        is_proportion = (
            (0 <= tree.value)
            & (tree.value <= 1)
            & (positives == np.round(tree.value * tree.samples, 6))
        )
        fields = {
            "feature": feature_names.take(pa.array(tree.feature, mask=is_leaf)),
            "threshold": pa.array(tree.threshold, mask=is_leaf),
            "left_child": pa.array(tree.left, mask=is_leaf),
            "right_child": pa.array(tree.right, mask=is_leaf),
            "samples": pa.array(tree.samples),
            "positives": pa.array(positives, mask=~is_proportion),
            "mean": pa.array(tree.value),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    return (
        _to_list_array([encode_nodes(tree) for tree in model.trees]).cast(nodes_type)
        if model.trees
        else pa.array([], nodes_type)
    )


def _decode_trees(node_lists: pa.ListArray, terms: Sequence[Term]) -> tuple[Tree, ...]:
    nodes = node_lists.flatten()
    tree_sizes = node_lists.value_lengths().to_numpy()
    end_offsets = np.cumsum(tree_sizes)
    node_indices = pa.array(
        np.arange(len(nodes)) - np.repeat(end_offsets - tree_sizes, tree_sizes)
    )
    feature_indices = pc.index_in(
        nodes.field("feature"), pa.array([term.label for term in terms], pa.string())
    )
    if feature_indices.null_count > nodes.field("feature").null_count:
        raise ValueError(
            "A tree splits on a feature that is not among its model's terms"
        )
    positive_rate = pc.divide(
        nodes.field("positives").cast(pa.float64()), nodes.field("samples")
    )
    fields = (
        feature_indices.cast(pa.int64()).fill_null(0),
        nodes.field("threshold").fill_null(0.0),
        pc.coalesce(nodes.field("left_child"), node_indices),
        pc.coalesce(nodes.field("right_child"), node_indices),
        nodes.field("samples"),
        pc.coalesce(nodes.field("mean"), positive_rate),
    )
    return tuple(
        Tree(*arrays)
        for arrays in zip(
            *(np.split(field.to_numpy(), end_offsets[:-1]) for field in fields)
        )
    )


def save_transformer(spark: SparkSession, path: str, transformer: Any) -> None:
    """Save a fitted imputer, scaler or encoder, overwriting the one at ``path``."""
    record = {
        "step": type(transformer).__name__,
        "fitted": json.dumps(asdict(transformer)),
    }
    Table(spark, path).replace(create_local_dataframe(spark, [record], _STEP_SCHEMA))


def load_transformer(
    spark: SparkSession, path: str, transformer_cls: type[Step]
) -> Step:
    """Load the fitted transformer at ``path``, which must be of type ``transformer_cls``."""
    record = Table(spark, path).read().first()
    if record["step"] != transformer_cls.__name__:
        raise ModelNotFoundError(
            f"{path} holds a fitted {record['step']}, not a {transformer_cls.__name__}"
        )
    return transformer_cls(**json.loads(record["fitted"]))
