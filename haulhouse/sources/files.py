"""Small-file I/O through the Hadoop FileSystem API, supporting any storage that Spark can write to."""

from __future__ import annotations

import re
from collections import defaultdict
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Skip the _SUCCESS marker to save a request. Readers detect completion from a manifest or from the job itself.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Metadata columns that identify a file. Every file-based source exposes them for each row.
FILE_COLUMNS = {
    "path": "_metadata.file_path",
    "length": "_metadata.file_size",
    "modified": "unix_micros(_metadata.file_modification_time)",
}


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list the files at `paths` and return their `FILE_COLUMNS` without opening them."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in FILE_COLUMNS.items())
    )


def list_input_files(df: DataFrame) -> DataFrame | None:
    """Return `list_files` for the input files of `df`, or None if it has none. Uses one request per directory."""
    files_by_dir = defaultdict(list)
    for file in df.inputFiles():
        files_by_dir[file.rpartition("/")[0]].append(file)
    paths = (
        unquote(files[0] if len(files) == 1 else directory)
        for directory, files in files_by_dir.items()
    )
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return list_files(df.sparkSession, *escaped_paths) if escaped_paths else None


def fingerprint_files(files_df: DataFrame) -> str:
    """Return a fingerprint of the listed files' paths, sizes and modification times."""
    count, digest = files_df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    return f"{count} files with digest {digest}"


class Folder:
    """A directory on shared storage. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._own: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, using the default filesystem if the path has no scheme."""
        return self._store.makeQualified(self._hadoop_path(self.path)).toString()

    def list(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, excluding hidden entries that Spark also ignores."""
        directory = self._locate(name)
        if not self._store.exists(directory):
            return []
        names = (
            status.getPath().getName() for status in self._store.listStatus(directory)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_file(self, name: str) -> bool:
        return self._store.isFile(self._locate(name))

    def exists(self) -> bool:
        return self._store.exists(self._locate(""))

    def size(self, name: str) -> int:
        """Return the total size of a directory's files in bytes."""
        return self._store.getContentSummary(self._locate(name)).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of all file paths, sizes and modification times. Listing runs on the executors."""
        status = self._store.getFileStatus(self._locate(""))
        if status.isFile():
            return f"{self.uri()}, {status.getLen()} bytes of {status.getModificationTime()}"
        return f"{self.uri()}, {fingerprint_files(list_files(self._spark, self.path))}"

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, content: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` instead of overwriting an existing file."""
        target_path = self._locate(name)
        temp_path = self._hadoop_path(target_path.getParent(), f".draft-{uuid4().hex}")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._store.exists(target_path) or not self._store.rename(
            temp_path, target_path
        ):
            self._store.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))
        self._own.add(name)

    def fresh_name(self, prefix: str) -> str:
        """Generate a subdirectory name that is unique across runs."""
        name = f"{prefix}{uuid4().hex}"
        self._own.add(name)
        return name

    def remove_own(self, name: str, with_empty_parent: bool = True) -> None:
        """Delete a path only if it or its parent was created or named by this instance."""
        parent = name.rpartition("/")[0]
        if name in self._own or parent in self._own:
            self._store.delete(self._locate(name), True)
        if with_empty_parent and parent in self._own and not self.list(parent):
            self._store.delete(self._locate(parent), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))
