"""Append-only versioned Parquet tables.

A table lives in a root folder; every write creates a new version folder
``v=NNNNNNNN`` holding one or more named parts, followed by an empty
``_COMMITTED`` marker. Readers take the greatest committed version, so a
write that died half-way is never read, and a new version never overwrites
the one being read. Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"
VERSION_PREFIX = "v="


class FileSystemClient:
    """Hadoop FileSystem calls through the session's JVM gateway."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._root = self._path_cls(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self._root
        for part in parts:
            p = self._path_cls(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return bool(self._fs.exists(self.path(*parts)))

    def children(self) -> list[str]:
        if not self._fs.exists(self._root):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._root) if s.isDirectory()]

    def touch(self, *parts: str) -> None:
        self._fs.create(self.path(*parts), False).close()


class VersionedTable:
    """A folder of committed table versions; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = FileSystemClient(spark, self.root)

    def versions(self) -> list[int]:
        found = []
        for name in self._fs.children():
            if name.startswith(VERSION_PREFIX) and self._fs.exists(name, MARKER):
                found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def current(self) -> int | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def _folder(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:08d}"

    def part_path(self, version: int, part: str = "data") -> str:
        return f"{self._folder(version)}/{part}"

    def has_part(self, version: int, part: str) -> bool:
        return self._fs.exists(f"{VERSION_PREFIX}{version:08d}", part)

    def read(self, part: str = "data", version: int | None = None) -> DataFrame:
        version = self.current() if version is None else version
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.part_path(version, part))

    def commit(self, parts: dict[str, DataFrame],
               writer: Callable[[DataFrame, str], object] | None = None) -> int:
        """Write ``parts`` as the next version and mark it committed.

        The next number is one above every folder present, committed or
        not, so a retried write never lands in a folder a failed one left.
        ``writer(df, path)`` replaces the default Parquet writer, for
        example to publish CSV.
        """
        numbers = [int(n[len(VERSION_PREFIX):]) for n in self._fs.children()
                   if n.startswith(VERSION_PREFIX)]
        version = max(numbers, default=0) + 1
        for part, df in parts.items():
            path = self.part_path(version, part)
            if writer is None:
                df.write.mode("errorifexists").parquet(path)
            else:
                writer(df, path)
        self._fs.touch(f"{VERSION_PREFIX}{version:08d}", MARKER)
        return version
