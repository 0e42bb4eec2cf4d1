"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def row_groups(self, parquet_file: str) -> int:
        """Return the number of row groups in a Parquet file, which caps its read parallelism."""
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_cls.open(
                input_file_cls.fromPath(self._path(parquet_file), self._fs.getConf())
            )
        ) as reader:
            return reader.getRowGroups().size()

    def names(self, folder: str) -> list[str]:
        """List the names of a folder's direct children. Returns an empty list if the folder does not exist."""
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_new_text(self, path: str, text: str) -> None:
        """Write a new text file atomically. Raises ``FileExistsError`` if it already exists."""
        folder, _, _ = path.rpartition("/")
        temp_path = f"{folder}/_draft-{uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raises ``FileExistsError`` instead of overwriting."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"Cannot move {source} to {target}")
            )


class FolderAllocator(HadoopFileSystem):
    """Allocates unique paths under ``parent`` and restricts deletion to the paths it owns."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._parent = parent
        self._made: set[str] = set()

    def new_name(self) -> str:
        name = uuid4().hex
        self._made.add(name)
        return name

    def write_own_text(self, name: str, text: str) -> None:
        """Write a file with ``write_new_text`` and track it so that ``discard`` can delete it."""
        self.write_new_text(f"{self._parent}/{name}", text)
        self._made.add(name)

    def discard(self, name: str) -> None:
        """Delete a path owned by this allocator, or a subfolder of one. Other paths are ignored."""
        top_level_name = name.partition("/")[0]
        if top_level_name not in self._made:
            return
        self._fs.delete(self._path(f"{self._parent}/{name}"), True)
        if not self.names(f"{self._parent}/{top_level_name}"):
            self._fs.delete(self._path(f"{self._parent}/{top_level_name}"), True)
            self._made.remove(top_level_name)
