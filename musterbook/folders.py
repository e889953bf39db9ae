"""Directory utilities built on the Hadoop FileSystem API to support any path Spark can read."""

import posixpath
import re
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession


class FileEntry(NamedTuple):
    """File or directory metadata, with a path relative to a root directory."""

    path: str
    is_file: bool
    size: int | None
    changed_at: datetime | None


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves consistently across nodes."""
        return self._files.makeQualified(self._path).toString()

    def opens_in_tasks(self) -> bool:
        """Return whether the directory is accessible through ``resolve_task_filesystem``.

        Some storage systems are only supported by, or accessible from, the JVM.
        """
        try:
            filesystem, path = resolve_task_filesystem(self.uri)
            return filesystem.get_file_info(path).type != FileType.NotFound
        except (ArrowException, OSError, ImportError, ValueError):
            return False

    def is_one_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._files.exists(self._new_path(self._path, relative_path))

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def entries(self, subdir: str) -> list[FileEntry]:
        """List the direct children of the relative path ``subdir``, including hidden and empty files."""
        return [
            FileEntry(
                posixpath.join(subdir, status.getPath().getName()),
                status.isFile(),
                status.getLen(),
                datetime.fromtimestamp(status.getModificationTime() / 1000, UTC),
            )
            for status in self._files.listStatus(self._new_path(f"{self.uri}/{subdir}"))
        ]

    def visible_files(self, pattern: str = "*") -> DataFrame:
        """Recursively load files visible to Spark as ``path``, ``modificationTime``, ``length`` and ``content``."""
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)
        return self._spark.read.load(
            escaped_path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Stream a copy of a file to another directory, which may be on a different filesystem."""
        source_path = self._new_path(f"{self.uri}/{name}")
        target_path = self._new_path(target._path, new_name)
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            source_path,
            target._files,
            target_path,
            False,
            self._files.getConf(),
        )

    def move(self, name: str, new_name: str) -> None:
        """Move a file to another relative path, overwriting any existing file."""
        source_path, target_path = (
            self._new_path(f"{self.uri}/{path}") for path in (name, new_name)
        )
        rename_enum = getattr(self._spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._files.mkdirs(target_path.getParent())
        getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
            self._files, source_path, target_path, options
        )

    def holds_foreign_files(self) -> bool:
        """Return whether the path is a file or contains anything other than Spark part files and hidden files."""
        non_spark_glob = "{[!_.p]*,p,p[!a]*,pa,pa[!r]*,par,par[!t]*,part,part[!-]*}"
        non_spark_entries = self._files.globStatus(
            self._new_path(self._path, non_spark_glob)
        )
        return bool(non_spark_entries) or self.is_one_file()

    def mark(self, name: str) -> None:
        """Create an empty marker file. Creation is atomic, so it can safely signal completion."""
        self._files.create(self._new_path(self._path, name)).close()

    def change_endings(self, old_suffix: str, new_suffix: str) -> None:
        """Rename files ending in ``old_suffix`` to end in ``new_suffix``."""
        for name in self.names():
            if name.endswith(old_suffix):
                new_name = name.removesuffix(old_suffix) + new_suffix
                self._files.rename(
                    self._new_path(self._path, name),
                    self._new_path(self._path, new_name),
                )

    def remove(self, name: str) -> None:
        """Recursively delete a child file or directory. Use only on paths created by the current run."""
        self._files.delete(self._new_path(self._path, name), True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only on directories created by the current run."""
        self._files.deleteOnExit(self._path)


class VersionedFolder:
    """A directory of numbered versions, where the latest published version is current.

    Intended for outputs with data-dependent file names. A rerun writes a new version instead of deleting files by
    name, and incomplete versions are never published. Cleanup of old versions is left to the retention policy.
    """

    _MARKER = "_PUBLISHED"

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def new(self) -> str:
        """Create the next version directory and return its path."""
        path = f"{self._path}/{max(map(int, self._numbers()), default=0) + 1:06d}"
        Folder(self._spark, path).create()
        return path

    def publish(self, path: str) -> None:
        """Publish a completed version by writing its marker file."""
        Folder(self._spark, path).mark(self._MARKER)

    def current(self) -> str | None:
        """Return the path of the latest published version, or ``None`` if there is none."""
        paths = (f"{self._path}/{version}" for version in reversed(self._numbers()))
        return next(
            (path for path in paths if Folder(self._spark, path).has(self._MARKER)),
            None,
        )

    def _numbers(self) -> list[str]:
        return [
            name for name in Folder(self._spark, self._path).names() if name.isdigit()
        ]


def resolve_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow filesystem and path for Python workers, which have no JVM access."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
