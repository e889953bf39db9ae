"""Write files with names derived from the data, which Spark's built-in writers do not support."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from musterbook.errors import SettingError
from musterbook.folders import Folder, resolve_task_filesystem
from musterbook.operators.partitions import setting_at_most
from musterbook.session import map_in_threads

_SAFE_CHARACTERS = "A-Za-z0-9 ._&()+-"
_PIECES_PER_SLICE = 2048

# A Python worker holds several copies of a batch in memory, and Spark's default batch fits thousands of whole files.
FILE_BATCH_LIMIT = ("spark.sql.execution.arrow.maxBytesPerBatch", 1024 * 1024)


def sanitize_file_name(name: Column) -> Column:
    """Sanitise a name for use as a single path segment.

    Safe names are unchanged. A name that could allow path traversal, hide the file or be too long is replaced by
    a hash of the full name followed by its sanitised suffix, so distinct names stay distinct.
    """
    safe_suffix = F.right(
        F.regexp_replace(name, f"[^{_SAFE_CHARACTERS}]", "_"), F.lit(80)
    )
    replacement = F.concat_ws("~", F.md5(name), safe_suffix)
    return F.when(
        name.rlike(rf"^[A-Za-z0-9][{_SAFE_CHARACTERS}]{{0,150}}\z"), name
    ).otherwise(replacement)


def write_named_files(pieces_df: DataFrame, root: str) -> None:
    """Write ``content`` to one file per relative ``path`` under ``root``.

    For text files split across rows, ``piece_no`` defines the order. Pieces are sorted and concatenated in parallel
    slices, so each file's single writer only appends the slices. It writes to a hidden temporary path and then
    moves the file into place, so readers never see a partial file and task retries are idempotent.

    Storage accessible only through Spark's file systems supports only such text files, with newline-terminated pieces.
    """
    folder = Folder(pieces_df.sparkSession, root)
    folder.create()
    if folder.opens_in_tasks():
        _write_in_tasks(pieces_df, folder)
    elif "piece_no" in pieces_df.columns:
        _write_through_spark(pieces_df, folder)
    else:
        raise SettingError(
            f"only text files can be written to {root}, because pyarrow cannot open it"
        )


def _concat_pieces_by_slice(pieces_df: DataFrame) -> DataFrame:
    sorted_contents = F.sort_array(
        F.collect_list(F.struct("piece_no", "content"))
    ).getField("content")
    slice_groups = pieces_df.groupBy(
        "path", F.floor(F.col("piece_no") / _PIECES_PER_SLICE).alias("slice")
    )
    return slice_groups.agg(F.array_join(sorted_contents, "").alias("content"))


def _write_in_tasks(pieces_df: DataFrame, root: Folder) -> None:
    if "piece_no" in pieces_df.columns:
        pieces_df = (
            _concat_pieces_by_slice(pieces_df)
            .repartition("path")
            .sortWithinPartitions("path", "slice")
        )
    contents_df = pieces_df.select("path", F.col("content").cast("binary"))
    write_partition = partial(_write_files, root=root.uri)
    with setting_at_most(pieces_df.sparkSession, *FILE_BATCH_LIMIT):
        contents_df.mapInArrow(write_partition, "path string").write.format(
            "noop"
        ).mode("append").save()


def _write_through_spark(pieces_df: DataFrame, root: Folder) -> None:
    """Write one part file per path to a hidden folder with Spark's text writer, then rename each from the driver."""
    temp_dir = f".{uuid.uuid4().hex}.parts"
    digest = F.sha2("path", 256).alias("digest")
    content = F.col("content")
    # Strip the trailing newline, since the text writer appends its own.
    lines = F.when(content.endswith("\n"), F.left(content, F.length(content) - 1))
    lines = lines.otherwise(
        F.raise_error(
            F.format_string("a piece of %s does not end its last line", "path")
        )
    )
    sorted_df = (
        _concat_pieces_by_slice(pieces_df)
        .select("*", digest)
        .repartition("digest")
        .sortWithinPartitions("digest", "slice")
    )
    writer = (
        sorted_df.select("digest", lines.alias("lines"))
        .write.partitionBy("digest")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(f"{root.uri}/{temp_dir}", compression="none", lineSep="\n")

    def commit_file(file: Row) -> None:
        (part_path,) = (
            entry.path
            for entry in root.entries(f"{temp_dir}/digest={file.digest}")
            if "/part-" in entry.path
        )
        root.move(part_path, file.path)

    for _ in map_in_threads(
        commit_file, pieces_df.select("path", digest).distinct().toLocalIterator()
    ):
        pass
    root.remove(temp_dir)


def _write_files(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_task_filesystem(root)
    for path, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0)):
        target_path = posixpath.join(base_path, path)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}.part"
        )
        filesystem.create_dir(posixpath.dirname(target_path))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for _, content in chunks:
                stream.write(content)
        filesystem.move(temp_path, target_path)
    return iter(())


def _iter_file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield ``(path, bytes)`` for each run of consecutive rows with the same path in a batch."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        start = 0
        for path, end in zip(
            path_runs.values.to_pylist(), path_runs.run_ends.to_pylist()
        ):
            yield path, b"".join(
                batch["content"][start:end].to_numpy(zero_copy_only=False)
            )
            start = end
