"""Small-file I/O and directory listings on any file system that Spark can write to."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    spark: SparkSession

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            hadoop_path,
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. A path without a scheme resolves to the cluster's default file system."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def takes_any_name(self, directory: str) -> bool:
        """Return whether ``directory`` supports non-ASCII names. On local disks this depends on the JVM locale."""
        is_local = self.qualified(directory).startswith("file:")
        return (
            not is_local
            or self.spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def write_json(self, path: str, document: Any) -> None:
        """Write a JSON document to ``path``, overwriting any existing file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(
                json.dumps(document, indent=2, ensure_ascii=False).encode() + b"\n"
            )
        finally:
            stream.close()

    def read_json(self, path: str) -> Any | None:
        """Read the JSON document at ``path``. Return None if it is missing or invalid, e.g. after a partial write."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        finally:
            stream.close()
