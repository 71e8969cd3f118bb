"""Read a CSV file or JSON document of any size in parallel by splitting it into *pages* at record boundaries.

Tasks scan byte ranges in parallel, a prefix scan over their summaries locates a record boundary in each range, and
tasks then read the spans between boundaries. Each page includes the CSV header or JSON wrapper, so it is a standalone
file that the landed-file parsers can read. Records therefore parse identically whether or not the file was split.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from civiclake.operators.joins import lookup, union_all
from civiclake.scratch import spill
from civiclake.session import bounded_tasks, run_concurrently
from civiclake.sources import byte_ranges
from civiclake.sources.csv_files import Dialect
from civiclake.sources.landing import is_paged

T = TypeVar("T")

PAGE_BYTES, MAX_RECORD_BYTES = 2 << 20, 256 << 20
_TASK_BYTES = 64 << 20
# Splitting a file takes a separate Spark job, which is not worthwhile for files of up to this many pages.
_MAX_UNSPLIT_PAGES = 8


class RecordTooLong(Exception):
    """A record, or the JSON surrounding the record array, is too large for a row. Often caused by an unclosed quote."""


@dataclass(frozen=True)
class LargeFile:
    """A file that every task can open through Arrow's file systems: a shared directory, HDFS, S3, GCS or Azure."""

    spark: SparkSession
    uri: str
    name: str
    size: int
    encoding: str
    page_bytes: int
    max_record_bytes: int

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        encoding: str = "UTF-8",
        page_bytes: int = PAGE_BYTES,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> "LargeFile":
        """Create a `LargeFile` for `path`, reducing `page_bytes` if needed so that every core gets a page."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        status = hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        ).getFileStatus(hadoop_path)
        uri = status.getPath().toUri().toASCIIString().replace("s3a://", "s3://")
        size = status.getLen()
        page_bytes = min(page_bytes, size // spark.sparkContext.defaultParallelism + 1)
        return cls(
            spark,
            uri,
            hadoop_path.getName(),
            size,
            encoding,
            page_bytes,
            max_record_bytes,
        )

    def sha256(self) -> str:
        """Hash the file by streaming its blocks in a single task, since SHA-256 cannot be computed in parallel."""
        return self._in_tasks(byte_ranges.sha256, [()])[0]

    def csv_pages(self, dialect: Dialect) -> DataFrame:
        """Split a CSV file into pages that each include the header. Fields may contain line breaks."""
        content_start, ranges = self._ranges()
        delimiters = {
            "separator": dialect.separator.encode(),
            "quote": dialect.quote.encode(),
        }
        in_quotes, boundaries = False, []
        for transitions in self._in_tasks(
            partial(byte_ranges.survey_csv, origin=content_start, **delimiters), ranges
        ):
            in_quotes, first_boundary = transitions[in_quotes]
            boundaries += first_boundary
        header, *spans = pairwise([content_start, *boundaries, self.size])
        return self._pages([[header, span] for span in spans] or [[header]])

    def json_pages(self, records_key: str | None) -> DataFrame:
        """Split the array under the top-level key `records_key`, or the top-level array, into pages.

        The first page is the rest of the document with the array emptied, so the document is valid if all pages are.
        """
        _, ranges = self._ranges()
        in_string, depth, range_states = False, 0, []
        for bounds, transitions in zip(
            ranges, self._in_tasks(byte_ranges.survey_json, ranges)
        ):
            range_states.append((*bounds, in_string, depth))
            in_string, depth_delta = transitions[in_string]
            depth += depth_delta
        range_markers = self._in_tasks(
            partial(byte_ranges.find_list, key=records_key), range_states
        )
        array_start = max(
            (offset for markers in range_markers for offset in markers.opening),
            default=self.size,
        )
        array_end = min(
            (
                offset
                for markers in range_markers
                for offset in markers.closing
                if offset > array_start
            ),
            default=None,
        )
        if array_end is None:
            return self._pages([[]])

        commas = [
            offset
            for markers in range_markers
            for offset in markers.first_comma
            if array_start < offset < array_end
        ]
        prefix, suffix = (
            (f"{{{json.dumps(records_key)}:[".encode(), b"]}")
            if records_key
            else (b"[", b"]")
        )
        record_pages = [
            [prefix, (start + 1, end), suffix]
            for start, end in pairwise([array_start, *commas, array_end])
        ]
        # A blank span between two commas would parse as an empty array, so substitute a comma to make it fail.
        return self._pages(
            [[(0, array_start + 1), (array_end, self.size)], *record_pages],
            blank=b"," if commas else b"",
        )

    def _ranges(self) -> tuple[int, list[tuple[int, int]]]:
        with byte_ranges.open_file(self.uri) as file:
            content_start = byte_ranges.find_content_start(file)
        return content_start, list(
            pairwise([*range(content_start, self.size, self.page_bytes), self.size])
        )

    def _n_tasks(self, num_items: int) -> int:
        return max(
            min(
                num_items,
                max(
                    self.spark.sparkContext.defaultParallelism,
                    math.ceil(self.size / _TASK_BYTES),
                ),
            ),
            1,
        )

    def _in_tasks(self, func: Callable[..., T], call_args: list[tuple]) -> list[T]:
        args_rdd = self.spark.sparkContext.parallelize(
            call_args, self._n_tasks(len(call_args))
        )
        return args_rdd.mapPartitions(
            partial(byte_ranges.call_on_file, func, self.uri)
        ).collect()

    def _pages(self, pages: list[byte_ranges.Page], blank: bytes = b"") -> DataFrame:
        """Read the pages into rows of `pagina` (0-based), `conteudo` and `codificacao`."""
        spans = (part for page in pages for part in page if isinstance(part, tuple))
        if any(
            end - start > self.page_bytes + self.max_record_bytes
            for start, end in spans
        ):
            raise RecordTooLong(
                f"{self.name} has a record of more than {self.max_record_bytes} bytes"
            )
        read_pages = partial(byte_ranges.read_pages, self.uri, pages, blank)
        page_numbers_df = self.spark.range(
            len(pages), numPartitions=self._n_tasks(len(pages))
        )
        pages_df = page_numbers_df.mapInArrow(
            read_pages, "pagina bigint, conteudo binary"
        )
        return pages_df.withColumn("codificacao", lit(self.encoding))


def read_csv_pages(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    encoding: str = "UTF-8",
    page_bytes: int = PAGE_BYTES,
) -> DataFrame:
    """Read a CSV file, directory or glob pattern as pages, with the source file path in `arquivo`.

    Small files become one page each and are all read in a single scan.
    """
    files_df = spark.read.format("binaryFile").load(path)
    is_small = col("length") <= _MAX_UNSPLIT_PAGES * page_bytes
    small_files_df = files_df.filter(is_small).selectExpr(
        "path AS arquivo", "content AS conteudo"
    )

    def split_file(file_path: str) -> DataFrame:
        pages_df = LargeFile.at(spark, file_path, encoding, page_bytes).csv_pages(
            dialect
        )
        return pages_df.select(lit(file_path).alias("arquivo"), "conteudo")

    large_file_dfs = run_concurrently(
        spark,
        (
            partial(split_file, file_path)
            for (file_path,) in files_df.filter(~is_small).select("path").collect()
        ),
    )
    return union_all([small_files_df, *large_file_dfs]).withColumn(
        "codificacao", lit(encoding)
    )


def parse_landed_files(
    files_df: DataFrame, parser: Callable[[DataFrame], DataFrame], position: str
) -> DataFrame:
    """Apply `parser` to the output of `select_files_by_layout`, returning records as if no file had been split."""
    if not is_paged(files_df):
        return parser(files_df)
    unpaged_records_df = parser(files_df.filter("pagina IS NULL").drop("pagina"))
    pages_df = files_df.filter("pagina IS NOT NULL")
    with bounded_tasks(files_df.sparkSession, pages_df.count() * PAGE_BYTES):
        paged_records_df = merge_pages_by_file(parser(pages_df), position, "id_arquivo")
    return unpaged_records_df.unionByName(
        paged_records_df.withColumn(
            position, col(position).cast(unpaged_records_df.schema[position].dataType)
        )
    )


def merge_pages_by_file(
    records_df: DataFrame, position: str, file_column: str
) -> DataFrame:
    """Convert each record's `position` from page-relative to file-relative, matching the numbering of an unsplit file.

    If any page has a `falha`, only the file's first failure row is kept, since an unreadable file yields no records.
    """
    materialized_df, _ = spill(
        records_df.withColumn(position, col(position).cast("bigint"))
    )
    page_stats_df = materialized_df.groupBy(file_column, "pagina").agg(
        count(position).alias("size"), F.max("falha").alias("falha")
    )
    file_window = f"OVER (PARTITION BY {file_column})"
    failed_page_expr = (
        f"(min(nvl2(falha, struct(falha, pagina), NULL)) {file_window}).pagina"
    )
    only_page_expr = f"coalesce({failed_page_expr}, if(sum(size) {file_window} = 0, 0, NULL)) AS _only_page"
    offset_expr = (
        f"sum(size) OVER (PARTITION BY {file_column} ORDER BY pagina) - size AS _before"
    )
    offsets_df, _ = spill(
        page_stats_df.selectExpr(file_column, "pagina", only_page_expr, offset_expr)
    )
    renumbered_df = lookup(
        materialized_df, offsets_df, [file_column, "pagina"]
    ).withColumn(position, col(position) + col("_before"))
    filtered_df = renumbered_df.filter(
        f"nvl2(_only_page, pagina = _only_page, {position} IS NOT NULL)"
    )
    return filtered_df.drop("pagina", "_only_page", "_before")


def merge_single_file_pages(records_df: DataFrame, position: str) -> DataFrame:
    """Apply `merge_pages_by_file` to the pages of a single file."""
    return merge_pages_by_file(
        records_df.withColumn("_file", lit(0)), position, "_file"
    ).drop("_file")
