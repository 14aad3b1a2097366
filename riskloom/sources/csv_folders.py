"""CSV exports published at a stable path for downstream tools."""

import uuid

from pyspark.sql import DataFrame

from riskloom.sources import files

# RFC 4180 quoting, with no trimming. Nulls are written as empty fields and empty strings as quoted empty fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_csv(df: DataFrame, parent_dir: str, name: str) -> DataFrame:
    """Publish ``df`` as UTF-8 CSV files in ``parent_dir/name`` and return the data read back from them.

    Files are written to a staging directory that is renamed on completion, so a failed job leaves
    the previous table in place. A replaced table is archived in ``_superseded`` rather than deleted.
    """
    spark = df.sparkSession
    version = f"{name}-{uuid.uuid4().hex}"
    output_dir = f"{parent_dir}/{name}"
    df.write.csv(f"{parent_dir}/_drafts/{version}", **_CSV_OPTIONS)
    if files.exists(spark, output_dir):
        files.move(spark, output_dir, f"{parent_dir}/_superseded/{version}")
    files.move(spark, f"{parent_dir}/_drafts/{version}", output_dir)
    # Use a unique sentinel for nullValue; otherwise Spark also reads quoted empty strings as null.
    return spark.read.csv(
        output_dir, df.schema, multiLine=True, nullValue=version, **_CSV_OPTIONS
    )
