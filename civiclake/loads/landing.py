"""Ingest downloaded files of any size into the landing area."""

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from civiclake.functions.dates import timestamp_ntz_literal
from civiclake.loads.large import LAYOUTS
from civiclake.operators.joins import union_all
from civiclake.operators.merge import next_id
from civiclake.scratch import spill
from civiclake.session import run_concurrently
from civiclake.sources.inputs import PAGES_TABLE, Inputs
from civiclake.sources.landing import MAX_ROW_BYTES, list_folder, with_file_contents
from civiclake.sources.large_files import PAGE_BYTES, LargeFile
from civiclake.staging import FILE_NAME_KEY


def land(
    spark: SparkSession,
    folder: str,
    data_dir: str,
    source_id: int,
    layout: str,
    encoding: str = "UTF-8",
    force: bool = False,
    max_row_bytes: int = MAX_ROW_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> int:
    """Append a folder's files to the landing area and return the number of files ingested.

    A file of up to `max_row_bytes` becomes one row of `arquivos`. Larger files are split in parallel into rows of
    `PAGES_TABLE`. Both tables share one id sequence, so the latest delivery takes precedence regardless of size. If a
    file cannot be split, `RecordTooLong` is raised and nothing is written.

    File names that the source has already delivered are skipped unless `force` is set.
    """
    tables = Inputs(spark, data_dir)
    stored_pages = tables.or_empty(PAGES_TABLE)
    existing_files = union_all(
        [tables.or_empty("arquivos"), stored_pages.filter("pagina = 0")]
    ).select("id", *FILE_NAME_KEY)
    listing = list_folder(
        spark,
        folder,
        source_id,
        layout,
        encoding,
        first_id=next_id(existing_files, "id"),
    )
    listing, file_count = spill(
        listing
        if force
        else listing.join(existing_files, list(FILE_NAME_KEY), "left_anti")
    )
    if large_files := listing.filter(col("tamanho") > max_row_bytes).collect():
        pages = union_all(
            run_concurrently(
                spark,
                (partial(_pages, spark, file, page_bytes) for file in large_files),
            )
        )
        pages.to(stored_pages.schema).write.mode("append").parquet(
            tables.path(PAGES_TABLE)
        )
    with_file_contents(listing, folder, max_row_bytes).write.mode("append").parquet(
        tables.path("arquivos")
    )
    return file_count


def _pages(spark: SparkSession, listed: Row, page_bytes: int) -> DataFrame:
    """Split a listed file into pages, each with the metadata and hash of the whole file."""
    file, (_, split_pages) = (
        LargeFile.at(spark, listed.path, listed.codificacao, page_bytes),
        LAYOUTS[listed.conjunto],
    )
    pages, digest = run_concurrently(spark, [partial(split_pages, file), file.sha256])
    metadata_columns = {
        name: lit(listed[name])
        for name in ("id", "conjunto", "tamanho", *FILE_NAME_KEY)
    }
    return pages.withColumns(
        {
            **metadata_columns,
            "recebido_em": timestamp_ntz_literal(listed.recebido_em),
            "hash_arquivo": lit(digest),
        }
    )
