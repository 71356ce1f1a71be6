"""File utilities for any Hadoop file system. Writes are atomic, so readers never see a partial file."""

import heapq
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_UNSPLITTABLE_EXTENSIONS = (
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


class FileSystemClient:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._configuration = self._context._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("Path")

    def _hadoop_class(self, name: str) -> JavaObject:
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{name}")

    def _open(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        return fs, fs.makeQualified(hadoop_path)

    def first_uris(self, df: DataFrame, limit: int) -> list[str]:
        """Return the first ``limit`` input file URIs by name, avoiding the per-file JVM call of ``inputFiles``."""
        jvm = self._context._jvm
        uris = (
            getattr(jvm, "org.apache.hadoop.util.StringUtils")
            .join("\n", df._jdf.inputFiles())
            .splitlines()
        )
        return heapq.nsmallest(limit, uris)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).getLen()

    def count_splits(self, path: str, split_bytes: int) -> int:
        """Estimate the number of input splits in a file. Most compression codecs are not splittable."""
        return (
            1
            if path.lower().endswith(_UNSPLITTABLE_EXTENSIONS)
            else max(1, self.size(path) // split_bytes)
        )

    def last_match(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last path in ``directory`` that matches the glob, or None."""
        fs, glob_path = self._open(f"{directory}/{pattern}")
        matches = fs.globStatus(glob_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str, replace: bool = True) -> None:
        """Write a UTF-8 file. With ``replace=False`` it fails if the file exists."""
        with self._staging(path) as staging_dir:
            fs, temp_path = self._open(f"{staging_dir}/draft")
            stream = fs.create(temp_path, False)
            try:
                stream.write(text.encode("utf-8"))
            finally:
                stream.close()
            self._publish(temp_path.toString(), path, replace)

    def write_lines(self, path: str, lines: DataFrame) -> None:
        """Write a report's ``(line_no, line)`` rows to a single UTF-8 file, ordered by ``line_no``."""
        with self._staging(path) as staging_dir:
            lines.repartition(1).sortWithinPartitions("line_no").select(
                "line"
            ).write.text(staging_dir)
            self._publish(self.last_match(staging_dir, "part-*"), path, replace=True)

    def make_temporary(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        fs, temp_dir = self._open(f"{parent}/scratch-{uuid.uuid4().hex}")
        fs.mkdirs(temp_dir)
        fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def write_temporary(
        self, parent: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write Parquet to a temporary directory under ``parent`` that is deleted on application exit."""
        fs, temp_dir = self._open(f"{parent}/table-{uuid.uuid4().hex}")
        df.write.partitionBy(*partition_by).parquet(temp_dir.toString())
        fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def replacing_folder(self, path: str, marker: str) -> Iterator[str]:
        """Yield a staging directory path and rename it to ``path`` if the block succeeds.

        An existing ``path`` that contains ``marker`` is backed up as ``<path>.before-<id>``.
        Any other existing ``path`` raises ``FileExistsError``.
        """
        fs, target = self._open(path)
        if fs.exists(target) and not fs.exists(self._path(target, marker)):
            raise FileExistsError(f"{path} exists and has no {marker!r}")
        run_id = uuid.uuid4().hex
        staging_dir, backup_dir = (
            f"{target.toString()}.{suffix}-{run_id}" for suffix in ("draft", "before")
        )
        yield staging_dir
        if fs.exists(target):
            self._publish(target.toString(), backup_dir, replace=False)
        self._publish(staging_dir, path, replace=False)

    @contextmanager
    def _staging(self, path: str) -> Iterator[str]:
        """Yield a hidden staging directory path next to ``path`` and delete it on exit."""
        fs, target = self._open(path)
        if fs.isDirectory(target):
            raise IsADirectoryError(path)
        staging_dir = self._path(target.getParent(), f"_staging-{uuid.uuid4().hex}")
        try:
            yield staging_dir.toString()
        finally:
            fs.delete(staging_dir, True)

    def _publish(self, source_path: str, target_path: str, replace: bool) -> None:
        _, target = self._open(target_path)
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop_class("FileContext").getFileContext(
            target.toUri(), self._configuration
        )
        file_context.rename(self._path(source_path), target, options)
