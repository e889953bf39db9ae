"""Validate that every file of a Parquet table has the declared columns, since Spark reads missing columns as null.

Only footers are read, on the executors. Successful validation writes a marker to the shared folder, keyed by the
files' paths, sizes and modification times, so each table version is validated once however many jobs read it.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.errors import SchemaError
from musterbook.folders import Folder, resolve_task_filesystem
from musterbook.session import map_in_threads
from musterbook.workspace import get_shared_folder

_MAX_REPORTED_FILES = 5

SchemaViolation = tuple[str, list[str]]


def read_validated_parquet(
    spark: SparkSession, path: str, schema: str, table_label: str
) -> DataFrame:
    """Read a table with a declared schema. Raises a ``SchemaError`` listing files with missing columns."""
    df = spark.read.schema(schema).parquet(path)
    folder = Folder(spark, path)
    if folder.is_one_file():
        _raise_on_violations(
            _find_violations_through_spark(spark, [folder.uri], df.columns), table_label
        )
        return df
    files_df = (
        folder.visible_files()
        .drop("content")
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    marker_folder = Folder(spark, f"{get_shared_folder(spark)}/checked-tables")
    version = _version(files_df, schema)
    if not marker_folder.has(version):
        if folder.opens_in_tasks():
            find_violations = partial(
                _find_violations_in_task, root=folder.uri, columns=df.columns
            )
            _raise_on_violations(
                files_df.mapInArrow(
                    find_violations, "file string, missing array<string>"
                )
                .sort("file")
                .take(_MAX_REPORTED_FILES),
                table_label,
            )
        else:
            _raise_on_violations(
                _find_violations_through_spark(
                    spark, (row.path for row in files_df.toLocalIterator()), df.columns
                ),
                table_label,
            )
        marker_folder.mark(version)
    return df


def _version(files_df: DataFrame, schema: str) -> str:
    digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*files_df.columns))
    ).first()
    return hashlib.sha256(f"{tuple(digest)} {schema}".encode()).hexdigest()[:32]


def _raise_on_violations(
    violations: Iterable[SchemaViolation], table_label: str
) -> None:
    reported_violations = islice(violations, _MAX_REPORTED_FILES)
    if messages := [
        f"in {file_path}, {table_label} lacks the column(s) {', '.join(missing_columns)}"
        for file_path, missing_columns in reported_violations
    ]:
        raise SchemaError("; ".join(messages))


def _find_missing_columns(
    file_path: str, file_columns: Iterable[str], columns: Sequence[str]
) -> list[str]:
    """Return the expected columns missing from a file. Partition columns in its path count as present."""
    present_columns = {
        *file_columns,
        *(
            segment.partition("=")[0]
            for segment in file_path.split("/")
            if "=" in segment
        ),
    }
    return [name for name in columns if name not in present_columns]


def _find_violations_in_task(
    batches: Iterable[pa.RecordBatch], root: str, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_task_filesystem(root)
    for batch in batches:
        for file_path in batch["path"].to_pylist():
            file_columns = pq.read_schema(
                base_path + file_path.removeprefix(root), filesystem=filesystem
            ).names
            if missing_columns := _find_missing_columns(
                file_path, file_columns, columns
            ):
                yield pa.record_batch(
                    {"file": [file_path], "missing": [missing_columns]}
                )


def _find_violations_through_spark(
    spark: SparkSession, file_paths: Iterable[str], columns: Sequence[str]
) -> Iterator[SchemaViolation]:
    """Check footers on the driver, for single files (not worth a Spark job) and storage only the JVM can access."""
    hadoop_path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")

    def check_file(file_path: str) -> SchemaViolation:
        schema = (
            reader_cls.readFooter(
                spark._jsc.hadoopConfiguration(), hadoop_path_cls(file_path)
            )
            .getFileMetaData()
            .getSchema()
        )
        return file_path, _find_missing_columns(
            file_path, map(schema.getFieldName, range(schema.getFieldCount())), columns
        )

    return (result for result in map_in_threads(check_file, file_paths) if result[1])
