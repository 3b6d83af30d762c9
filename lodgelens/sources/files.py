"""Access small metadata and report files on any file system Spark is configured for."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Recursively list data files with their ``path``, ``length`` and ``modificationTime``."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop("content")


class FileStore:
    """Hadoop FileSystem wrapper that resolves paths like Spark. Never deletes or moves files."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its file system scheme."""
        fs, hadoop_path = self._locate(str(path))
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> str:
        """Return a metadata fingerprint for change detection.

        It covers a file's size and modification time or, for a directory, the path, size and
        modification time of every data file under it.
        """
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        if status.isFile():
            return f"{status.getLen()}-{status.getModificationTime()}"
        hash_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        return str(list_files(self._spark, path).selectExpr(hash_expr).first()[0])

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match a glob pattern."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        fs, hadoop_path = self._locate(f"{escaped_dir}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"found no {path}")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
