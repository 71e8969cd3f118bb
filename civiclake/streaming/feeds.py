"""Streaming file sources. A feed is a directory that receives new Parquet files for one source table."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from civiclake.sources.inputs import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Feed:
    """A stream's source path, trigger interval and rate limit. The stream's checkpoint tracks the processed files.

    With an `interval` such as "5 minutes" the stream keeps running; without one it stops once it has caught up.
    """

    path: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    @classmethod
    def of_table(
        cls, data_dir: str, table: str, max_files_per_batch: int | None = None
    ) -> "Feed":
        """Create a feed that reads a source table in place. New rows must arrive as new files in its directory."""
        # A streaming source path cannot be a single file, but a glob pattern matches either a file or a directory.
        return cls(
            f"{data_dir}/{{{table}.parquet}}", max_files_per_batch=max_files_per_batch
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the feed as a stream with the schema of the source `table`, adding each row's path as `feed_file`."""
        reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path).selectExpr(
            "*", "_metadata.file_path AS feed_file"
        )


def reread_batch_files(
    spark: SparkSession, table: str, feed_files: Iterable[str]
) -> DataFrame:
    """Re-read files from the current micro-batch, so that streaming state can store file paths instead of full rows."""
    escaped_paths = (
        re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri)) for uri in feed_files
    )
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(*escaped_paths)
