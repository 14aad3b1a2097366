"""Jobs that promote models to Production."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from riskloom.operators import versions
from riskloom.runtime import log
from riskloom.settings import PRODUCTION
from riskloom.sources import files
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import ModelNotFoundError
from riskloom.sources.tables import Table


def promote_finished_runs(
    spark: SparkSession,
    registry: str,
    output: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Register and promote the best model of each logged run that is not yet registered.

    If ``output`` is given, changes apply to a copy of the registry at that path. Models found in ``models`` are
    registered with their parameters. The rest are registered as metadata only, with a warning, and loaders skip them.
    """
    files.require_path(spark, registry)
    source = Registry(spark, registry)
    target = Registry(spark, output or registry)
    if output:
        target.start_from(source)
    candidates_df = versions.get_unregistered_winners(
        source.run_log(), target.versions()
    )
    if models:
        candidates_df = candidates_df.join(
            Table(spark, models).read(), ["model_name", "run_id"], "left"
        )
    promoted_df = target.promote(candidates_df)
    for version in promoted_df.filter(
        (col("stage") == PRODUCTION) & (array_size("terms") == 0)
    ).collect():
        log.warning(
            "Version %s of %s is in Production without parameters",
            version.model_version,
            version.model_name,
        )
    return promoted_df


def promote_model(
    spark: SparkSession, models: str, model_name: str, registry: str
) -> DataFrame:
    """Register a saved model as the new Production version of ``model_name``."""
    model_df = Table(spark, models).read().filter(col("model_name") == model_name)
    if model_df.isEmpty():
        raise ModelNotFoundError(f"No model named {model_name} was saved at {models}")
    return Registry(spark, registry).promote(versions.to_candidates(model_df))
