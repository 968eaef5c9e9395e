"""Directory listing and small marker file I/O on any file system Spark supports."""

import os
import re
import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        fs = self._path(path).getFileSystem(self._settings)
        self._is_local = fs.getScheme() == "file"
        # Skip checksums locally: a file and its checksum file cannot be replaced atomically.
        self._system = fs.getRawFileSystem() if self._is_local else fs

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def canonical(self, path: str) -> str:
        """Return the canonical path: absolute, with its scheme and local symlinks resolved."""
        qualified = self._system.makeQualified(self._path(path))
        if self._is_local:
            return "file:" + os.path.realpath(qualified.toUri().getPath())
        return qualified.toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def below(self, base_dir: str, pattern: str) -> list[str]:
        """Return the paths under ``base_dir`` that match a glob pattern, as relative paths."""
        depth = pattern.count("/") + 1
        paths = self.matches(f"{escape_glob(base_dir)}/{pattern}")
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_rows(self, path: str) -> int:
        """Read the row count from a Parquet file's footer."""
        reader_class = self._spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        reader = reader_class.open(self._settings, self._path(path))
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        self.rename(self._draft(path, text), path)

    def replace_text(self, path: str, text: str) -> None:
        """Atomically overwrite a small text file, so readers never see a partial write."""
        temp_path = self._path(self._draft(path, text))
        target = self._path(path)
        if not self._is_local:
            mode = self._hadoop.Options.Rename
            options = self._spark.sparkContext._gateway.new_array(mode, 1)
            options[0] = mode.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(temp_path, target, options)
        elif not self._system.rename(temp_path, target):
            raise OSError(f"could not replace {path}")

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only on paths the caller created during this run."""
        self._system.delete(self._path(path), True)

    def _draft(self, path: str, text: str) -> str:
        temp_path = f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
