"""Feed definitions, the landing zone for their files, and restoring a landing zone from an archive table."""

import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from motorlake.functions.columns import quoted
from motorlake.sources.folders import Folder, new_temp_name
from motorlake.sources.tables import create_file_stream_reader

NO_FEED = "none"

# Names and types of the columns added to every record during ingestion.
LINEAGE_COLUMNS = {
    "rescued_data": "string",
    "file_path": "string",
    "load_timestamp": "timestamp",
}

# Characters that would hide a restored file from Spark, be interpreted as a glob, or allow path traversal.
UNSAFE_IN_PATH = re.compile(r"(?<![^/])[_./]|/\Z|[^A-Za-z0-9_./-]")
# Escaping can push a name over the file system's length limit. Such names are split into nested directories, and the
# file gets a short basename without escape sequences so that it still matches its feed's glob.
MAX_NAME_LENGTH = 240
FOLD, SHORT_NAME = "~/~", "/~~"


@dataclass(frozen=True)
class Feed:
    """A source feed, made up of files whose name contains ``keyword`` and ends in ``.csv`` or ``.json``.

    ``columns`` maps the expected columns to their types. Each column is read from the header with the same name
    (case-insensitive) or from its alias in ``other_headers``. The first non-null value among ``id_columns`` identifies
    a record.
    """

    name: str
    keyword: str
    file_format: str
    columns: Mapping[str, str]
    id_columns: Sequence[str]
    other_headers: Mapping[str, str] = field(default_factory=dict)
    drops_blank_rows: bool = False

    @property
    def file_pattern(self) -> str:
        """The glob pattern for the feed's file names."""
        return f"*{self.keyword}*.{self.file_format}"

    @property
    def bronze_schema(self) -> str:
        """The declared schema of the feed's bronze table, as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}"
            for name, dtype in {**self.columns, **LINEAGE_COLUMNS}.items()
        )

    @property
    def headers(self) -> dict[str, str]:
        """A mapping from each accepted lowercase header to its declared column."""
        return {header: name for name, header in self.other_headers.items()} | {
            name: name for name in self.columns
        }

    def picks_up(self, path: Column) -> Column:
        """Return whether a file belongs to this feed. Matching is case-sensitive and uses only the basename."""
        return path.endswith(f".{self.file_format}") & substring_index(
            path, "/", -1
        ).contains(self.keyword)


@dataclass(frozen=True)
class LandingZone:
    """A directory tree into which upstream systems move fully written files.

    If ``escaped_names`` is set, names on disk are percent-encoded, as written by ``restore_files``. Ingestion commits
    after every ``bytes_per_batch`` of input, which defaults to the session's ``batch_bytes``.
    """

    root: str
    escaped_names: bool = False
    bytes_per_batch: int | None = None

    def new_files(self, spark: SparkSession, feed: Feed) -> DataStreamReader:
        """Return a stream reader that recursively discovers the feed's files."""
        return create_file_stream_reader(spark, self.bytes_per_batch).option(
            "pathGlobFilter", feed.file_pattern
        )

    def relative_path(self, spark: SparkSession, uri_col: str) -> Column:
        """Convert the file URI that Spark reports in ``uri_col`` to a path relative to the root."""
        root_pattern = (
            rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{Folder(spark, self.root).depth()}}}/"
        )
        path = url_decode(
            replace(regexp_replace(uri_col, root_pattern, ""), lit("+"), lit("%2B"))
        )
        return (
            url_decode(regexp_replace(path, f"{SHORT_NAME}.*|{FOLD}", ""))
            if self.escaped_names
            else path
        )


def route_files(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add a ``feed`` column, with one row per file and matching feed. Unmatched files get one row with ``none``."""
    matches = [when(feed.picks_up(col("file_path")), feed.keyword) for feed in feeds]
    candidates = array(*matches, when(coalesce(*matches).isNull(), NO_FEED))
    return files_df.withColumn("feed", explode(candidates)).filter("feed IS NOT NULL")


def restore_files(archive_df: DataFrame, root: str) -> LandingZone:
    """Restore an archive table of ``file_path`` and ``content`` to files under ``root``, writing from the executors.

    Each file is written to a temporary path and renamed, so readers and retried tasks never see a partial file.
    Existing files are skipped.
    """
    folder = Folder(archive_df.sparkSession, root)
    folder.create()
    location = folder.qualified()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = _arrow_file_system(location)
        if file_system.get_file_info(base_path).type != fs.FileType.Directory:
            raise RuntimeError(
                f"An executor cannot see {location}; use a folder that all machines share"
            )
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                target_path = posixpath.join(base_path, _escape_path(path))
                if file_system.get_file_info(target_path).is_file:
                    continue
                temp_path = posixpath.join(
                    posixpath.dirname(target_path), new_temp_name()
                )
                file_system.create_dir(posixpath.dirname(target_path))
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, target_path)
            yield pa.record_batch({"written": [batch.num_rows]})

    archive_df.select("file_path", "content").mapInArrow(
        write_files, "written bigint"
    ).agg(F.sum("written")).collect()
    return LandingZone(root, escaped_names=True)


def _escape_path(path: str) -> str:
    escaped = UNSAFE_IN_PATH.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()), path
    )
    nested_path = re.sub(
        f"[^/]{{{MAX_NAME_LENGTH}}}(?=[^/])", lambda match: match[0] + FOLD, escaped
    )
    name = posixpath.basename(escaped)
    return (
        nested_path + SHORT_NAME + re.sub("(%..)+", "-", name)
        if len(name) > MAX_NAME_LENGTH
        else nested_path
    )


def _arrow_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, mapping the ``s3a`` scheme to ``s3``."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"\As3a:", "s3:", location))
