"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Files:
    """Client for the Hadoop file systems available to a Spark session. Only deletes paths that it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system(path).exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._system(path).getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        statuses = self._system(folder).listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under a folder that match a glob pattern."""
        statuses = self._system(folder).globStatus(
            self._path(f"{literal_path(folder)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or ())

    def ensure_folder(self, folder: str) -> None:
        self._system(folder).mkdirs(self._path(folder))

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a folder whose name is unique across runs and return its path."""
        folder = f"{parent}/{prefix}-{uuid4().hex}"
        self.ensure_folder(folder)
        self._made.add(folder)
        return folder

    def discard(self, path: str) -> None:
        """Delete a path created by this instance's ``new_folder`` or ``create``. Other paths are ignored."""
        if path in self._made:
            self._system(path).delete(self._path(path), True)
            self._made.remove(path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a staging folder that is hidden from Spark's readers and deleted on exit."""
        folder = self.new_folder(parent, "_staging")
        try:
            yield folder
        finally:
            self.discard(folder)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a folder that is deleted when the application exits."""
        folder = self.new_folder(parent, prefix)
        self._system(folder).deleteOnExit(self._path(folder))
        return folder

    def parent(self, path: str) -> str:
        return self._system(path).makeQualified(self._path(path)).getParent().toString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system(path).makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the OS path if the path is on a mounted file system, otherwise None."""
        uri = self._system(path).makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        return self._system(path).getFileStatus(self._path(path)).getLen()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return (
            self._system(path).makeQualified(self._path(path)).toUri().toASCIIString()
        )

    def first_line(self, path: str) -> str:
        """Return the first line of an optionally compressed UTF-8 file, or an empty string if the file is empty."""
        with self._reader(path) as reader:
            return reader.readLine() or ""

    def first_line_end(self, path: str) -> str | None:
        """Return the first line's terminator (LF, CR or CRLF), or None if it has none."""
        with self._reader(path) as reader:
            return self._java("java.util.Scanner")(reader).findWithinHorizon(
                r"\r\n?|\n", 0
            )

    def create(self, path: str, content: str | bytes) -> None:
        """Create a small file atomically. Fails if it already exists."""
        with self.temporary_folder(self.parent(path)) as staging_folder:
            staged_path = f"{staging_folder}/draft"
            with closing(
                self._system(staged_path).create(self._path(staged_path))
            ) as stream:
                stream.write(content.encode() if isinstance(content, str) else content)
            self.rename(staged_path, path)
        self._made.add(path)

    def rename(self, source: str, target: str, replace: bool = False) -> None:
        """Move a file or folder. ``replace`` allows overwriting an existing file, but never a folder."""
        rename_modes = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_modes, 1)
        options[0] = rename_modes.OVERWRITE if replace else rename_modes.NONE
        file_context_class = self._java("org.apache.hadoop.fs.FileContext")
        file_context = file_context_class.getFileContext(
            self._system(target).getUri(), self._conf
        )
        file_context.rename(self._path(source), self._path(target), options)

    def change_suffix(self, path: str, suffix: str) -> None:
        """Change the extension of a newly written file."""
        if not self._system(path).rename(
            self._path(path), self._path(path.rpartition(".")[0] + suffix)
        ):
            raise OSError(f"{path} could not be renamed")

    def can_concatenate(self, path: str) -> bool:
        """Return whether the file system can concatenate files by relinking their blocks, as HDFS does."""
        return self._system(path).hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concatenate(self, part_paths: Sequence[str]) -> str:
        """Concatenate files from one folder, in order, into the first without copying data, and return its path."""
        first, *rest = part_paths
        if rest:
            sources = self._gateway.new_array(self._path, len(rest))
            for index, part_path in enumerate(rest):
                sources[index] = self._path(part_path)
            self._system(first).concat(self._path(first), sources)
        return first

    @contextmanager
    def _reader(self, path: str):
        hadoop_path = self._path(path)
        codec = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._conf
        ).getCodec(hadoop_path)
        with closing(self._system(path).open(hadoop_path)) as raw_stream:
            stream = codec.createInputStream(raw_stream) if codec else raw_stream
            yield self._java("java.io.BufferedReader")(
                self._java("java.io.InputStreamReader")(stream, "UTF-8")
            )

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)
