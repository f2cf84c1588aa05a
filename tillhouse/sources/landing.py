"""Read CSV files from a landing folder.

Spark's CSV reader drops blank lines and silently repairs malformed quoting, but Bronze must account for every line.
Files are therefore read as text, one input split at a time, and each line is validated against RFC 4180 before it
is parsed into the 21 string columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.files import HadoopFolder
from tillhouse.operators.sequences import (
    max_preceding,
    with_running_aggregates,
    sum_preceding,
)
from tillhouse.schema import FEED_COLUMNS
from tillhouse.scratch import CountedFrame, cached, materialize

CRLF = "\r\n"
FEED_HEADER = ",".join(FEED_COLUMNS)
FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)
FILE_CHUNKS_SCHEMA = "_name string, source_file string, records_before bigint"
# Input files averaging fewer lines than this are rebalanced to avoid writing many small output files.
SMALL_FILE_LINES = 10_000

# Without charToEscapeQuoteEscaping, Spark defaults to the NUL character and drops it from quoted fields.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(FEED_COLUMNS) - 1}}}\z"
)
_HEADER_PATTERN = rf"(?i)^\x{{FEFF}}?{FEED_HEADER}\z"


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder, read recursively, and the format options for its files.

    Files are identified by their path relative to the folder. Names starting with a dot or an underscore are skipped,
    so in-progress uploads can use them; every load reports the skipped names.

    Attributes:
        path: Folder path on any file system that Spark supports.
        line_end: Line separator; defaults to any of CR, LF and CRLF. With ``CRLF``, quoted fields may contain an LF.
        encoding: UTF-8, or ISO-8859-1 for legacy spreadsheet exports.
        files_per_batch: Maximum number of files per micro-batch, oldest first; defaults to all pending files.
        multiline: Whether quoted fields may contain the line separator. Requires ``line_end``.
        pieces: Path of the table mapping chunks to source files, for folders written by ``restore_files``.
    """

    path: str
    line_end: str | None = None
    encoding: str = "UTF-8"
    files_per_batch: int | None = None
    multiline: bool = False
    pieces: str | None = None

    def __post_init__(self) -> None:
        if self.multiline and not self.line_end:
            raise ValueError(
                "records of several lines can be put together exactly only if line_end is given"
            )

    def read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read all files as lines of text for ``numbered_lines``. Pass ``spark.read`` or ``spark.readStream``."""
        # By default a stream ignores files a week older than the newest one, such as files restored from a backup.
        reader = reader.schema("line string").option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        text_df = reader.text(
            self.path, lineSep=self.line_end, recursiveFileLookup=True
        )
        line = (
            F.col("line")
            if self.encoding == "UTF-8"
            else F.decode(F.col("line").cast("binary"), self.encoding)
        )
        return text_df.select(
            line, "_metadata.file_path", "_metadata.file_block_start"
        ).toDF("line", "_path", "_offset")

    def skipped_files(self, spark: SparkSession) -> list[str]:
        """List the files and subfolders that ``read`` skips. Empty for archives, whose hidden entries are internal."""
        return [] if self.pieces else HadoopFolder(spark, self.path).hidden_entries()

    @contextmanager
    def numbered_lines(
        self, text_df: DataFrame, skip: int = 0
    ) -> Iterator[CountedFrame]:
        """Convert ``read`` output to ``source_file, line_no, line``, dropping the first ``skip`` lines of each file.

        To avoid shuffling a whole file to one task, line numbers come from a running total of per-split line counts.
        The input is cached inside the ``with`` block, which also keeps its splits stable across passes. Any columns
        added by the caller are cached and returned too.
        """
        data_columns = text_df.drop("_path", "_offset").columns
        with cached(
            text_df.withColumn("_position", F.monotonically_increasing_id())
        ) as indexed_df:
            observation = Observation()
            split_row_count = F.greatest(
                F.least("_lines", F.col("_last_line") - skip), F.lit(0)
            )
            splits = materialize(
                self._splits(indexed_df).observe(
                    observation, F.sum(split_row_count).alias("rows")
                )
            )
            row_count = observation.get["rows"] or 0
            file_line_no = F.col("_last_line") - (
                F.col("_last_position") - F.col("_position")
            )
            lines_df = (
                indexed_df.join(splits.frame, ["_path", "_offset"])
                .filter(file_line_no > skip)
                .select(
                    "source_file",
                    (F.col("records_before") + file_line_no).alias("line_no"),
                    *data_columns,
                )
            )
            if row_count < SMALL_FILE_LINES * splits.rows:
                partition_key = F.xxhash64(
                    "source_file", F.floor(F.col("line_no") / SMALL_FILE_LINES)
                )
                lines_df = (
                    lines_df.withColumn("_stretch", partition_key)
                    .hint("rebalance", "_stretch")
                    .drop("_stretch")
                )
            yield CountedFrame(lines_df, row_count)

    @contextmanager
    def records(self, text_df: DataFrame) -> Iterator[CountedFrame]:
        """Yield ``numbered_lines`` for the CSV records after the header. Multiline records use their first line number.

        The ``readable`` flag is persisted with each record, so validation is not repeated on later passes.
        """
        if self.multiline:
            with self.numbered_lines(text_df) as lines:
                merged = materialize(
                    with_readable_flag(
                        _merge_multiline_records(lines.frame, self.line_end).filter(
                            "line_no > 1"
                        )
                    )
                )
            yield merged
        else:
            with self.numbered_lines(with_readable_flag(text_df), skip=1) as lines:
                yield lines

    def _splits(self, indexed_df: DataFrame) -> DataFrame:
        """Return one row per input split with its file, line count and last line number within the file."""
        spark = indexed_df.sparkSession
        folder_prefix_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]*){{0,{HadoopFolder(spark, self.path).depth}}}/"
        splits_df = (
            indexed_df.groupBy("_path", "_offset")
            .agg(
                F.count("*").alias("_lines"), F.max("_position").alias("_last_position")
            )
            .withColumn(
                "_last_line",
                F.sum("_lines").over(Window.partitionBy("_path").orderBy("_offset")),
            )
            .withColumn(
                "_name", _unescape(F.regexp_replace("_path", folder_prefix_pattern, ""))
            )
        )
        if self.pieces:
            return splits_df.join(
                spark.read.schema(FILE_CHUNKS_SCHEMA).parquet(self.pieces),
                "_name",
                "left",
            )
        return splits_df.withColumns(
            {"source_file": F.col("_name"), "records_before": F.lit(0)}
        )


def is_readable(line: Column) -> Column:
    """Check that a line is correctly encoded RFC 4180 CSV with exactly the feed's number of fields."""
    return F.is_valid_utf8(line) & line.rlike(_RECORD_PATTERN)


def is_feed_header(line: Column) -> Column:
    """Check that a line lists the feed's column names in order, ignoring case and a leading byte-order mark."""
    return line.rlike(_HEADER_PATTERN)


def with_readable_flag(lines_df: DataFrame) -> DataFrame:
    """Add a ``readable`` flag indicating whether ``line`` is a valid feed record."""
    return lines_df.withColumn("readable", is_readable(F.col("line")))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the feed columns by parsing ``line`` positionally where ``readable`` is true. Empty fields become null."""
    # Prepend an empty field so the parser does not strip a byte-order mark from the first line of each task.
    padded_line = F.when(F.col("readable"), F.concat(F.lit(","), "line"))
    fields = F.from_csv(
        padded_line, f"_pad string, {FEED_SCHEMA}", _QUOTE_ESCAPE_OPTIONS
    )
    # Use a generator so each line is parsed once; Spark would inline a plain projection into filters and join keys.
    return lines_df.select("*", F.inline(F.array(fields))).drop("_pad")


def _merge_multiline_records(lines_df: DataFrame, line_end: str) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    Lines with an odd number of quotes alternately open and close a multiline record, so only those few lines are
    sorted. A line whose quote is never closed is left unchanged.
    """
    key_columns = ["source_file", "line_no"]
    odd_quotes_df = lines_df.filter(F.regexp_count("line", F.lit('"')) % 2 == 1).select(
        *key_columns
    )
    running_aggs = {
        "earlier": sum_preceding(F.lit(1)),
        "first": max_preceding("line_no"),
    }
    closing_df = with_running_aggregates(
        odd_quotes_df, ["source_file"], ["line_no"], running_aggs
    ).filter("earlier % 2 = 1")
    spans_df = closing_df.select(
        "source_file",
        "first",
        F.explode(F.sequence("first", "line_no")).alias("line_no"),
    )
    tagged_df = lines_df.join(materialize(spans_df).frame, key_columns, "left")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    merged_df = (
        tagged_df.filter("first IS NOT NULL")
        .groupBy("source_file", "first")
        .agg(F.array_join(sorted_lines, line_end))
    )
    return (
        tagged_df.filter("first IS NULL").select(*key_columns, "line").union(merged_df)
    )


def _unescape(encoded_path: Column) -> Column:
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
