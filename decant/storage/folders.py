"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=(?:true|false; length=(\d+));.*? modification_time=(-?\d+);",
    re.DOTALL,
)

# Matches a path component that Spark's readers do not skip as hidden.
_VISIBLE_NAME_PATTERN = r"/(?!\.|_(?![^/;]*=))[^/\x00]*(?<!\._COPYING_)"


class Entry(NamedTuple):
    """A directory listing entry. ``size`` is None for folders."""

    path: str
    size: int | None
    modified_millis: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


class FolderScanResult(NamedTuple):
    """Result of a recursive scan: whether any visible files exist, and the entries that need special handling."""

    has_files: bool
    empty: list[Entry]
    large: list[Entry]
    hidden: list[Entry]


class Folder:
    """A folder on a file system accessible to the Spark session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        entries = (
            self._entries(self._files.listStatus(self._path)) if self.exists() else []
        )
        return sorted(entry.name for entry in entries)

    def inspect(self, large_digits: int) -> FolderScanResult:
        """Scan recursively for empty, large and hidden entries. The path may also be a file or a glob.

        A file is large if its size in bytes has more than ``large_digits`` digits. There may be millions of
        normal files, so they are filtered out of each listing before it leaves the JVM.
        """
        has_normal_files, visible, hidden = False, [], []
        if not (statuses := self._files.globStatus(self._path_class(self.path))):
            raise FileNotFoundError(self.path)
        for depth in itertools.count():
            parents_pattern = f"(?:{_VISIBLE_NAME_PATTERN}){{{max(0, depth - 1)}}}"
            normal_file_pattern = rf"{parents_pattern}{_VISIBLE_NAME_PATTERN}; isDirectory=false; length=[1-9]\d{{0,{large_digits - 1}}};"
            entries = sorted(
                self._entries(statuses, without=normal_file_pattern),
                key=lambda entry: entry.path,
            )
            has_normal_files |= len(entries) < len(statuses)
            for entry in entries:
                if re.search(
                    rf"{parents_pattern}{_VISIBLE_NAME_PATTERN}\Z", entry.path
                ):
                    visible.append(entry)
                elif re.search(rf"{parents_pattern}/[^/]*\Z", entry.path) and (
                    depth or entry.size is not None
                ):
                    hidden.append(entry)
            subfolders = [entry.path for entry in entries if entry.size is None]
            if not subfolders:
                break
            # A glob lists any number of folders in one call, but also re-lists every parent level.
            if len(subfolders) == 1:
                statuses = self._files.listStatus(self._path_class(subfolders[0]))
            else:
                statuses = self._files.globStatus(
                    self._path_class(self.path + "/*" * (depth + 1))
                )
        files = [entry for entry in visible if entry.size is not None]
        large_files = [entry for entry in files if entry.size >= 10**large_digits]
        return FolderScanResult(
            has_normal_files or bool(files),
            [entry for entry in files if not entry.size],
            large_files,
            hidden,
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def head(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of the file at this path."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file in this folder. The file must not already exist."""
        stream = self._files.create(self._path_class(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: Folder) -> None:
        """Move the folder with a single rename. ``target`` must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder, and delete it on exit unless it was renamed."""
        folder = self / f"_staging-{uuid.uuid4().hex}"
        folder.create()
        try:
            yield folder
        finally:
            self._files.delete(folder._path, True)

    def _entries(self, statuses, without: str | None = None) -> list[Entry]:
        """Convert Hadoop file statuses to entries.

        Per-entry JVM calls take seconds per ten thousand files, so the listing is fetched as one string
        when the statuses use the standard ``toString`` format. Only in that case are entries whose string
        matches the ``without`` pattern excluded.
        """
        if not statuses or not _FILE_STATUS_PATTERN.search(statuses[0].toString()):
            return [
                Entry(
                    s.getPath().toString(),
                    s.getLen() if s.isFile() else None,
                    s.getModificationTime(),
                )
                for s in statuses
            ]
        if without is None:
            listing = getattr(
                self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
            ).toString(statuses)
        else:
            listing = self._printed_without(statuses, without)
        matches = _FILE_STATUS_PATTERN.findall(listing)
        return [
            Entry(path, int(size) if size else None, int(mtime))
            for path, size, mtime in matches
        ]

    def _printed_without(self, statuses, pattern: str) -> str:
        jvm = self._spark._jvm
        writer = getattr(jvm, "java.io.StringWriter")()
        iterator_utils = getattr(jvm, "org.apache.commons.collections4.IteratorUtils")
        status_list = iterator_utils.toList(iterator_utils.getIterator(statuses))
        getattr(jvm, "org.apache.commons.io.IOUtils").writeLines(
            status_list, "\0", writer
        )
        exclude_pattern = getattr(jvm, "java.util.regex.Pattern").compile(
            rf"(?<![^\x00])[^\x00]*?{pattern}[^\x00]*+\x00"
        )
        return exclude_pattern.matcher(writer.getBuffer()).replaceAll("")
