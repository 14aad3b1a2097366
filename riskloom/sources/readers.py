"""Batch readers with declared schemas. A missing path or column fails before any processing starts."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.functions import csv_fields
from riskloom.functions.times import parse_utc
from riskloom.operators.keyed import broadcast_if_small, join_group_attributes
from riskloom.runtime import create_local_dataframe, materialise_to_parquet
from riskloom.schemas import UNREADABLE_LINE
from riskloom.sources import files
from riskloom.sources.tables import Table

_FORMATS_BY_EXTENSION = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
}
_FILE_LISTING_SCHEMA = schemas.struct(path=schemas.TEXT, file_name=schemas.TEXT)
EXPORT_FILE_GLOB = "*.csv*"


def detect_format(spark: SparkSession, path: str, default: str = "parquet") -> str:
    """Detect the format of a file, or of the files in a directory, from the file extension."""
    files.require_path(spark, path)
    extension = path.removesuffix(".gz").rpartition(".")[2]
    if extension in _FORMATS_BY_EXTENSION:
        return _FORMATS_BY_EXTENSION[extension]
    formats = (
        name
        for suffix, name in _FORMATS_BY_EXTENSION.items()
        if files.holds(spark, path, f"*.{suffix}*")
    )
    return next(formats, default)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_cols: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Read Parquet, JSON Lines, CSV with the schema's column names as its header, or a versioned table.

    Returns the declared columns present in the input, plus any undeclared ones if ``keep_others`` is set.
    Missing columns are never added, and an input that lacks any of ``required_cols`` raises ``ValueError``.
    """
    table = Table(spark, path)
    if table.was_started():
        df = table.read()
        return df.to(
            _resolve_read_schema(df.schema, schema, required_cols, keep_others, path)
        )
    file_format = detect_format(spark, path)
    file_schema = infer_file_schema(spark, path, file_format) or schema
    output_schema = _resolve_read_schema(
        file_schema, schema, required_cols, keep_others, path
    )
    # CSV fields are read by position, so the read schema must list every column in file order.
    read_schema = (
        _resolve_read_schema(file_schema, schema, required_cols, True, path)
        if file_format == "csv"
        else output_schema
    )
    return (
        with_fail_fast(spark.read.format(file_format).schema(read_schema))
        .load(path)
        .to(output_schema)
    )


def infer_file_schema(
    spark: SparkSession, path: str, file_format: str
) -> StructType | None:
    """Infer the schema from Parquet footers, CSV headers or JSON keys. Return None if there are no files."""
    try:
        return (
            spark.read.format(file_format)
            .load(path, header=True, mode="DROPMALFORMED")
            .schema
        )
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def with_fail_fast[Reader: (DataFrameReader, DataStreamReader)](
    reader: Reader,
) -> Reader:
    """Configure the reader to fail on any malformed record."""
    return reader.options(mode="FAILFAST", header=True, enforceSchema=False, escape='"')


def read_transactions(
    spark: SparkSession, path: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a transaction ledger. CSV input must use the export's header names, in any order."""
    if detect_format(spark, path) == "csv":
        return _read_csv_ledger(spark, path, required_cols)
    return read_table(spark, path, schemas.TRANSACTIONS, required_cols)


def read_profiles(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Read a customer table: one row per ``customer_id``, with features and labels."""
    return read_table(
        spark, path, schemas.PROFILES, ("customer_id", *required_cols), keep_others
    )


def read_requests(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read scoring or loan requests.

    JSON Lines input gets an extra ``unreadable_line`` column; see ``configure_json_request_reader``.
    """
    if detect_format(spark, path) == "json":
        return nullify_corrupt_records(
            configure_json_request_reader(spark.read, schema).load(path)
        )
    return read_table(spark, path, schema, schemas.get_required_columns(schema)).to(
        schema
    )


def configure_json_request_reader[Reader: (DataFrameReader, DataStreamReader)](
    reader: Reader, schema: StructType
) -> Reader:
    """Configure a JSON reader to keep corrupt records, so they can be quarantined without failing the job."""
    read_schema = StructType(
        [*schema, *schemas.struct(**{UNREADABLE_LINE: schemas.TEXT})]
    )
    return (
        reader.format("json")
        .schema(read_schema)
        .option("columnNameOfCorruptRecord", UNREADABLE_LINE)
    )


def nullify_corrupt_records(requests: DataFrame) -> DataFrame:
    """Set the partially parsed fields of corrupt records to null, since a partial request is invalid."""
    data_cols = requests.drop(UNREADABLE_LINE).columns
    return requests.withColumns(
        {name: when(isnull(UNREADABLE_LINE), col(name)) for name in data_cols}
    )


def require_columns(
    actual_cols: Sequence[str], required_cols: Sequence[str], path: str
) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    if missing := [
        name for name in dict.fromkeys(required_cols) if name not in actual_cols
    ]:
        raise ValueError(
            f"{path} has no column {', '.join(missing)}; its columns are {', '.join(actual_cols)}"
        )


def _resolve_read_schema(
    actual: StructType,
    declared: StructType,
    required_cols: Sequence[str],
    keep_others: bool,
    path: str,
) -> StructType:
    require_columns(actual.names, required_cols, path)
    typed_fields = [
        declared[field.name] if field.name in declared.names else field
        for field in actual
    ]
    return StructType(
        [
            field
            for field in typed_fields
            if keep_others or field.name in (*declared.names, *required_cols)
        ]
    )


def _read_csv_ledger(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    """Read clean CSV files with a common header. Malformed data raises an error, so ingest dirty files first."""
    raw_df = with_fail_fast(spark.read).csv(path)
    require_columns(
        raw_df.columns,
        [schemas.CSV_HEADERS[name] for name in ("transaction_id", *required_cols)],
        path,
    )
    columns = []
    for field in schemas.TRANSACTIONS:
        if (header := schemas.CSV_HEADERS[field.name]) in raw_df.columns:
            raw = csv_fields.null_if_missing(col(header))
            parsed = (
                parse_utc(raw)
                if field.dataType == schemas.TIME
                else csv_fields.cast_field(raw, field.dataType)
            )
            error = raise_error(concat(lit(f"Unreadable {header}: "), raw))
            columns.append(
                when(raw.isNotNull(), coalesce(parsed, error)).alias(field.name)
            )
    return raw_df.select(columns)


def read_export_lines(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read CSV exports as (file_name, line_no, line_text), from raw files or from a table of lines.

    ``skip`` is a materialised table of file names to exclude. Excluded files are never opened.
    """
    if detect_format(spark, path) != "csv":
        return _exclude_files(
            read_table(spark, path, schemas.EXPORT_LINES, schemas.EXPORT_LINES.names),
            skip,
        )
    text_df = spark.read.text(path, pathGlobFilter=EXPORT_FILE_GLOB)
    if skip is not None:
        paths = [unquote(uri) for uri in text_df.inputFiles()]
        listing = [
            {"path": file_path, "file_name": file_path.rpartition("/")[2]}
            for file_path in paths
        ]
        new_files = _exclude_files(
            create_local_dataframe(spark, listing, _FILE_LISTING_SCHEMA), skip
        ).collect()
        text_df = spark.read.text([files.escape(file.path) for file in new_files])
    return number_lines(with_file_blocks(text_df))


def _exclude_files(df: DataFrame, skip: DataFrame | None) -> DataFrame:
    return (
        df
        if skip is None
        else df.join(broadcast_if_small(skip), "file_name", "left_anti")
    )


def with_file_blocks(text_df: DataFrame) -> DataFrame:
    """Return each line of a text scan with its source file name and block start offset."""
    return text_df.select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, even when the file is split across tasks.

    Scan IDs are consecutive within a block, so per-block line counts give the offset from ID to line
    number without sorting the lines. The scan is materialised first because Spark sizes splits by the
    available cores, so a rescan could split the files differently after executors are added or removed.
    """
    lines = materialise_to_parquet(
        df.withColumn("scan_id", monotonically_increasing_id())
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("n"), F.max("scan_id").alias("last")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = block_stats.select(
        "file_name", "block", (last_line_no - col("last")).alias("shift")
    )
    return join_group_attributes(lines, offsets, ["file_name", "block"]).select(
        "file_name", (col("scan_id") + col("shift")).alias("line_no"), "line_text"
    )
