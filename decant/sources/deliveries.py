"""Load a directory tree of input files as a DataFrame: ``file_id``, ``path``, ``received_at``, ``layout``, ``content``.

The receiver may add a metadata prefix to a file name, containing an ID that is unique within the tree,
the arrival timestamp and the layout declared by the sender::

    1042__20240102T031750.000000__columns__branch114_cards.json

Without this prefix, the ID is a hash of the path, ``received_at`` is the modification time (in UTC),
and the layout is auto-detected.

A large JSON Lines file is loaded as multiple rows, one per split (see :mod:`decant.sources.pieces`).
"""

import logging
import re
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    unix_millis,
    when,
    xxhash64,
)

from decant.session import create_small_dataframe
from decant.sources.pieces import begins_with_lines, read_pieces
from decant.storage.folders import Entry, Folder

logger = logging.getLogger(__name__)

DETECT_LAYOUT = "<detect>"

# Use small partitions when decoding. Spark packs the largest files first and by default creates about one task
# per core, which would make the first task a straggler.
DECODING_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}

# Files of 10 MB or more count as large. Their first _PEEK_BYTES are inspected to check whether they are splittable.
_LARGE_FILE_SIZE_DIGITS = 7
_PEEK_BYTES = 1 << 20

_FILE_NAME_METADATA_PATTERN = r"/(-?\d+)__(\d{8}T\d{6}\.\d{6})__([a-z0-9-]+)__[^/]*$"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class InputFiles:
    """Input files from a folder (searched recursively), a glob or a single file path.

    Spark's readers skip names starting with ``_`` or ``.``, which are usually marker files or incomplete copies.
    These are recorded in ``skipped`` and logged. ``layout`` applies to files without a metadata prefix.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: str = DETECT_LAYOUT
    ) -> None:
        self._spark, self._layout = spark, layout
        self._findings = Folder(spark, path).inspect(_LARGE_FILE_SIZE_DIGITS)
        self.path = path
        self.is_empty = not self._findings.has_files
        self.skipped = [entry.path for entry in self._findings.hidden]
        if self.skipped:
            logger.warning(
                "Skipping %d hidden names, such as %s",
                len(self.skipped),
                self.skipped[0],
            )

    def read(self) -> DataFrame:
        """Read the metadata and content of all files."""
        small_files = self._scan().filter(col("length") < 10**_LARGE_FILE_SIZE_DIGITS)
        other_groups = _read_file_groups(
            self._spark, self._findings.empty + self._findings.large, self._layout
        )
        return _union_file_groups([small_files, *other_groups], self._layout)

    def listing(self) -> DataFrame:
        """List all files in the :func:`to_file_listing` format, for use with :func:`read_listed_files`."""
        return to_file_listing(self._scan()).union(self.empty_files())

    def empty_files(self) -> DataFrame:
        """List the zero-byte files, which Spark's file sources skip."""
        return to_file_listing(_with_empty_content(self._spark, self._findings.empty))

    def _scan(self) -> DataFrame:
        return (
            self._spark.read.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(self.path, recursiveFileLookup=True)
        )


def read_input_files(
    spark: SparkSession, path: str, layout: str = DETECT_LAYOUT
) -> DataFrame:
    """Read the files at ``path`` using :class:`InputFiles`."""
    return InputFiles(spark, path, layout).read()


def read_archived_files(archive: DataFrame) -> DataFrame:
    """Read an archive table with one file per row, which avoids listing and opening millions of small files."""
    layout = col("layout") if "layout" in archive.columns else lit(DETECT_LAYOUT)
    return archive.select(
        "file_id",
        col("file_name").alias("path"),
        "received_at",
        layout.alias("layout"),
        "content",
    )


def stream_listing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving under a folder, regardless of age, in the :func:`to_file_listing` format.

    Spark skips empty files and duplicates a whole batch for each file name in it that looks like a glob.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFileAge", "100000d")
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return to_file_listing(reader.load(folder, recursiveFileLookup=True))


def to_file_listing(files: DataFrame) -> DataFrame:
    """Select ``file_id``, ``received_at`` and the ``Entry`` fields without opening any files."""
    file_id, _, received_at, _ = _file_metadata_columns(DETECT_LAYOUT)
    entry_columns = (
        "path",
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified_millis"),
    )
    return files.select(file_id, received_at, *entry_columns)


def read_listed_files(spark: SparkSession, entries: Sequence[Entry]) -> DataFrame:
    """Read the metadata and content of the listed files. ``entries`` must not be empty."""
    return _union_file_groups(
        _read_file_groups(spark, entries, DETECT_LAYOUT), DETECT_LAYOUT
    )


def get_file_read_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for reading mostly small input files.

    Spark's default file open cost of 4 MB yields one task and one output file per 32 input files, however
    small they are. By default, it also launches one listing task per path when given a list of paths.
    """
    return {
        "spark.sql.files.openCostInBytes": "4096",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def _read_file_groups(
    spark: SparkSession, entries: Sequence[Entry], layout: str
) -> list[DataFrame]:
    """Group files by read strategy (whole, split or empty) and return a DataFrame for each group present."""

    def is_splittable(entry: Entry) -> bool:
        declared_layout = (
            match[3]
            if (match := re.search(_FILE_NAME_METADATA_PATTERN, entry.path))
            else layout
        )
        if declared_layout == DETECT_LAYOUT:
            return begins_with_lines(Folder(spark, entry.path).head(_PEEK_BYTES))
        return declared_layout == "lines"

    empty_entries = [entry for entry in entries if not entry.size]
    whole_file_paths = []
    split_file_paths = []
    for entry in filter(lambda entry: entry.size, entries):
        paths = (
            split_file_paths
            if entry.size >= 10 ** _LARGE_FILE_SIZE_DIGITS and is_splittable(entry)
            else whole_file_paths
        )
        paths.append(_GLOB_CHARACTER.sub(r"\\\g<0>", entry.path))
    groups = (
        [
            spark.read.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(whole_file_paths)
        ]
        if whole_file_paths
        else []
    )
    groups += [read_pieces(spark, split_file_paths)] if split_file_paths else []
    return groups + (
        [_with_empty_content(spark, empty_entries)] if empty_entries else []
    )


def _with_empty_content(spark: SparkSession, entries: Sequence[Entry]) -> DataFrame:
    files = create_small_dataframe(
        spark, entries, "path string, length bigint, at bigint"
    )
    return files.selectExpr(
        "path", "timestamp_millis(at) AS modificationTime", "length", "X'' AS content"
    )


def _union_file_groups(groups: list[DataFrame], layout: str) -> DataFrame:
    files = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), groups)
    return files.select(
        *_file_metadata_columns(layout),
        *files.drop("path", "modificationTime", "length").columns,
    )


def _file_metadata_columns(layout: str) -> list[Column]:
    prefix_id, prefix_time, prefix_layout = (
        regexp_extract("path", _FILE_NAME_METADATA_PATTERN, group)
        for group in (1, 2, 3)
    )
    iso_time = regexp_replace(
        prefix_time, r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3 $4:$5:"
    )
    modified_at = expr(
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    )
    return [
        coalesce(prefix_id.try_cast("bigint"), xxhash64("path")).alias("file_id"),
        col("path"),
        coalesce(iso_time.try_cast("timestamp_ntz"), modified_at).alias("received_at"),
        when(prefix_layout != "", prefix_layout).otherwise(layout).alias("layout"),
    ]
