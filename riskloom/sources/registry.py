"""Model registry and training run log, stored as three tables in one directory."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.models.model import Model
from riskloom.operators import versions
from riskloom.runtime import (
    collect_at_most,
    create_local_dataframe,
    log,
    run_concurrently,
)
from riskloom.settings import ARCHIVED, PREPARATION, PRODUCTION, RISK_MODELS
from riskloom.sources.saved_models import ModelNotFoundError, decode_model, load_model
from riskloom.sources.tables import Table

VERSIONS = "saved_models.parquet"
TREES = "forest_trees.parquet"
RUN_LOG = "run_log.parquet"

# A forest is sent to every executor, so its size is checked before it is loaded.
MAX_FOREST_NODES = 1_000_000
MAX_LIVE_VERSIONS = 200


class Registry:
    """Store for model versions and their parameters, forest trees, and the run log.

    Reads work on any directory with this layout. Writes require a new directory or one written by this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        versions_table: str = VERSIONS,
        trees_table: str = TREES,
    ):
        self.spark = spark
        self.folder = path.rstrip("/")
        self.versions_table = versions_table
        self.trees_table = trees_table

    def versions(self) -> DataFrame:
        """Return one row per registered model version."""
        return self._read(self.versions_table, schemas.MODEL_VERSIONS)

    def trees(self) -> DataFrame:
        """Return one row per tree of each registered forest."""
        return self._read(self.trees_table, schemas.FOREST_TREES)

    def run_log(self) -> DataFrame:
        """Return one row per logged parameter or metric."""
        return self._read(RUN_LOG, schemas.RUN_LOG)

    def load(
        self,
        *names: str,
        stages: Sequence[str] = (PRODUCTION,),
        local: str | None = None,
    ) -> Model:
        """Return the first model that loads, trying the latest version of each name one stage at a time.

        Candidates that can't be loaded are logged and skipped. If none loads, fall back to the saved models
        at ``local`` when that path is given.
        """
        errors = []
        for stage, name in product(stages, names):
            if version := self._highest(
                (col("model_name") == name) & (col("stage") == stage)
            ):
                try:
                    return self._model_of(version)
                except ModelNotFoundError as exc:
                    log.warning("%s and can't be loaded", exc)
                    errors.append(f". {exc}")
        message = f"The registry at {self.folder} has no {' or '.join(names)} in stage {' or '.join(stages)} to load"
        if not local:
            raise ModelNotFoundError(message + "".join(errors))
        log.warning("%s; using the models saved at %s", message, local)
        return load_model(self.spark, local, *names)

    def load_serving(
        self,
        local: str | None = None,
        stages: Sequence[str] = (PRODUCTION,),
        names: Sequence[str] = RISK_MODELS,
    ) -> Model:
        """Load the model that serves scoring requests, by default preferring the forest to the logistic model.

        For a registered model, ``preparation_version`` is the preprocessing version registered by the same
        run, falling back to the model's own version.
        """
        model = self.load(*names, stages=stages, local=local)
        if model.version is None:
            return model
        preparation = self._highest(
            (col("model_name") == PREPARATION) & (col("run_id") == model.run_id)
        )
        return replace(
            model,
            preparation_version=(
                preparation.model_version if preparation else model.version
            ),
        )

    def load_each(self, *names: str, local: str | None = None) -> list[Model]:
        """Load one model per name, concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.load, name, local=local) for name in names)
        )

    def load_live(self, *names: str, besides: Model) -> list[Model]:
        """Load all non-archived versions of the named models, excluding ``besides``."""
        is_excluded = (col("model_name") == besides.name) & (
            col("model_version") == besides.version
        )
        live_df = self.versions().filter(
            col("model_name").isin(*names) & (col("stage") != ARCHIVED) & ~is_excluded
        )
        return [
            self._model_of(row)
            for row in collect_at_most(
                live_df, MAX_LIVE_VERSIONS, "live model versions"
            )
        ]

    def promote(self, candidates: DataFrame) -> DataFrame:
        """Register candidates as the new Production versions of their models and return all versions.

        Candidates need model_name, run_id, finished_at and auc_score; other saved-model columns are optional.
        Already registered candidates are skipped. Trees are written first and versions are updated in one
        final atomic write, so an interrupted run leaves the previous Production models in place.
        """
        existing_df = self.versions()
        new_df = candidates.join(existing_df, ["model_name", "run_id"], "left_anti")
        if "trees" in new_df.columns:
            self._table(self.trees_table).append(
                versions.build_tree_rows(new_df).join(
                    self.trees(), "model_id", "left_anti"
                )
            )
        return (
            self._table(self.versions_table)
            .replace(versions.promote(existing_df, new_df.drop("trees")))
            .read()
        )

    def log(self, runs: Mapping[str, Mapping[str, Mapping[str, float | None]]]) -> None:
        """Append to the run log in one write. ``runs`` maps run ID -> kind (param or metric) -> key -> value."""
        logged_at = datetime.now(UTC).replace(tzinfo=None)
        first_id = time.time_ns()
        entries = [
            (run_id, logged_at, kind, key, None if value is None else float(value))
            for run_id, values_by_kind in runs.items()
            for kind, values in values_by_kind.items()
            for key, value in values.items()
        ]
        records = [
            dict(zip(schemas.RUN_LOG.names, (entry_id, *entry)))
            for entry_id, entry in enumerate(entries, first_id)
        ]
        self._table(RUN_LOG).append(
            create_local_dataframe(self.spark, records, schemas.RUN_LOG)
        )

    def start_from(self, source: "Registry") -> None:
        """Initialise this registry as a copy of ``source``, unless its versions table already exists."""
        if not self._table(self.versions_table).exists():
            run_concurrently(
                self.spark,
                lambda: self._table(self.trees_table).replace(source.trees()),
                lambda: self._table(RUN_LOG).replace(source.run_log()),
            )
            self._table(self.versions_table).replace(source.versions())

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        """Read a registry table. An uncommitted table is empty; columns missing from plain Parquet are null."""
        table = self._table(name)
        if table.exists():
            return table.read().to(schema)
        if table.is_plain():
            return self.spark.read.schema(schema).parquet(table.path)
        return create_local_dataframe(self.spark, [], schema)

    def _highest(self, condition: Column) -> Row | None:
        return self.versions().filter(condition).orderBy(desc("model_version")).first()

    def _model_of(self, version: Row) -> Model:
        record = version.asDict(recursive=True)
        version_label = f"Version {version.model_version} of {version.model_name}"
        if (
            version.intercept is not None
            or version.centroids is not None
            or version.model_name == PREPARATION
        ):
            return decode_model(record)
        trees = self.trees().filter(col("model_id") == version.model_id)
        [node_count] = trees.agg(F.sum(array_size("nodes.samples"))).first()
        if not node_count:
            raise ModelNotFoundError(
                f"{version_label} is registered without its parameters"
            )
        if node_count > MAX_FOREST_NODES:
            raise ValueError(
                f"{version_label} has {node_count:,} nodes; at most {MAX_FOREST_NODES:,} can be served"
            )
        return decode_model(
            record, trees.toArrow().sort_by("tree_id")["nodes"].combine_chunks()
        )
