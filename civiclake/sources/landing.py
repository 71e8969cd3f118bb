"""The landing zone: incoming files are stored as rows of the source table `arquivos`, or of `PAGES_TABLE` if large."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, substring_index

from civiclake.operators.joins import union_all
from civiclake.operators.ordered import add_row_numbers
from civiclake.sources.inputs import PAGES_TABLE, Tables

MAX_ROW_BYTES = 32 << 20


def list_folder(
    spark: SparkSession,
    path: str,
    source_id: int,
    layout: str,
    encoding: str = "UTF-8",
    first_id: int = 1,
) -> DataFrame:
    """List the metadata of every file under `path`, assigning ids by modification time and then by path.

    No file is opened. Spark's `binaryFile` source skips zero-byte files.
    """
    files_df = _read_binary_files(spark, path).select(
        "modificationTime", "path", "length"
    )
    return add_row_numbers(
        files_df, ["modificationTime", "path"], "id", first_id
    ).select(
        "id",
        lit(source_id).cast("bigint").alias("id_fonte"),
        lit(layout).alias("conjunto"),
        substring_index("path", "/", -1).alias("nome_arquivo"),
        lit(encoding).alias("codificacao"),
        col("modificationTime").cast("timestamp_ntz").alias("recebido_em"),
        col("length").alias("tamanho"),
        "path",
    )


def with_file_contents(
    listing_df: DataFrame, path: str, max_bytes: int | None = None
) -> DataFrame:
    """Load the listed files as `arquivos` rows. Files larger than `max_bytes` are skipped without being read."""
    files_df = _read_binary_files(listing_df.sparkSession, path)
    within_limit_df = (
        files_df if max_bytes is None else files_df.filter(col("length") <= max_bytes)
    )
    return listing_df.join(
        within_limit_df.select("path", "content"), "path"
    ).selectExpr(
        "id",
        "id_fonte",
        "conjunto",
        "nome_arquivo",
        "codificacao",
        "recebido_em",
        "content AS conteudo",
    )


def read_folder(
    spark: SparkSession,
    path: str,
    source_id: int,
    layout: str,
    encoding: str = "UTF-8",
    first_id: int = 1,
) -> DataFrame:
    """Read every file that `list_folder` finds as one row of `arquivos`."""
    return with_file_contents(
        list_folder(spark, path, source_id, layout, encoding, first_id), path
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def get_landed_files(tables: Tables) -> DataFrame:
    """Return all landed files and pages. If the pages table exists, unsplit files have a null `pagina`."""
    return union_all(
        tables[name] for name in ("arquivos", PAGES_TABLE) if name in tables
    )


def is_paged(files_df: DataFrame) -> bool:
    """Return whether the DataFrame may contain pages as well as whole files."""
    return "pagina" in files_df.columns


def select_files_by_layout(files_df: DataFrame, layout: str) -> DataFrame:
    """Select the landed files of one layout, renaming `id` to `id_arquivo`. Pages keep their number and file hash."""
    page_columns = ("pagina", "hash_arquivo") if is_paged(files_df) else ()
    return files_df.filter(col("conjunto") == layout).selectExpr(
        "id AS id_arquivo",
        "id_fonte",
        "nome_arquivo",
        "recebido_em",
        "codificacao",
        "conteudo",
        *page_columns,
    )


def decoded_text() -> Column:
    """Decode a landed file and strip its byte-order mark. Return null if the bytes are invalid in its encoding."""
    content_expr = (
        "if(substr(conteudo, 1, 3) = X'EFBBBF', substr(conteudo, 4), conteudo)"
    )
    return expr(f"""CASE
            WHEN codificacao RLIKE '(?i)^utf-?8$' THEN try_validate_utf8(string({content_expr}))
            WHEN codificacao RLIKE '(?i)^(iso-8859-1|latin-?1)$' THEN decode({content_expr}, 'ISO-8859-1')
        END""")


def file_metadata_columns(files_df: DataFrame) -> list[str]:
    """Return the file metadata columns that are propagated to each parsed record."""
    return [
        column
        for column in files_df.columns
        if column not in ("codificacao", "conteudo")
    ]
