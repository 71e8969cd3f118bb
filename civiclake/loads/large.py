"""Load single files that are too large to land as one row, such as a national export, boundary file or API dump."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from civiclake.loads.amendments import AMENDMENT_CSV, AMENDMENT_FILES
from civiclake.loads.audit import INTERNAL_SOURCE
from civiclake.loads.finances import ACCOUNT_FILES, ACCOUNT_JSON
from civiclake.loads.municipalities import BOUNDARY_FILES, LOCALITY_FILES, LOCALITY_JSON
from civiclake.loads.runner import LoadResult, WriteResult
from civiclake.loads.works import WORK_CSV, WORK_FILES
from civiclake.session import bounded_tasks, run_concurrently
from civiclake.sources.csv_files import parse_csv_records
from civiclake.sources.inputs import Tables
from civiclake.sources.large_files import (
    LargeFile,
    RecordTooLong,
    merge_single_file_pages,
)
from civiclake.sources.literals import create_literal_df
from civiclake.warehouse.store import Transaction, Warehouse

LARGE_FILES_PREFIX = "staging/grandes/"


def _check_types(files: DataFrame, _: Tables) -> DataFrame:
    """Parse a public works export to stage as is. Only unparsable records are rejected; they keep their raw text."""
    reason = """CASE
        WHEN falha IS NOT NULL THEN 'arquivo'
        WHEN erros = array('campos') THEN 'campos'
        WHEN size(erros) > 0 THEN 'tipo'
    END"""
    validated = parse_csv_records(files, WORK_CSV).withColumn("motivo", expr(reason))
    return validated.withColumn("texto", expr("nvl2(motivo, texto, NULL)"))


# Maps each layout to its load spec and the function that splits a file into pages.
LAYOUTS = {
    "malhas": (BOUNDARY_FILES, lambda file: file.json_pages("features")),
    "financas": (ACCOUNT_FILES, lambda file: file.json_pages(ACCOUNT_JSON.records)),
    "localidades": (
        LOCALITY_FILES,
        lambda file: file.json_pages(LOCALITY_JSON.records),
    ),
    "emendas": (AMENDMENT_FILES, lambda file: file.csv_pages(AMENDMENT_CSV.dialect)),
    "obras": (
        replace(WORK_FILES, check=_check_types),
        lambda file: file.csv_pages(WORK_CSV.dialect),
    ),
}


def load_large_file(
    warehouse: Warehouse,
    tables: Tables,
    file: LargeFile,
    layout: str,
    source_id: int = INTERNAL_SOURCE["id_fonte"],
) -> LoadResult:
    """Write a file's accepted records, typed and numbered, to the table `LARGE_FILES_PREFIX + layout`.

    They overwrite the partition of any earlier file with the same name. Rejected records are quarantined, as is the
    whole file if any part of it is unreadable. In both cases the load log records the file's counts and SHA-256.
    `tables` provides the `municipios` or `dimensoes` reference data that the layout's records are validated against.
    """
    spec, split_pages = LAYOUTS[layout]
    table = LARGE_FILES_PREFIX + layout

    def parse_records() -> DataFrame:
        try:
            return merge_single_file_pages(
                spec.check(split_pages(file), tables), spec.position
            )
        except RecordTooLong as error:
            placeholder_page = create_literal_df(
                file.spark,
                [{"pagina": 0}],
                "pagina bigint, conteudo binary, codificacao string",
            )
            return merge_single_file_pages(
                spec.check(placeholder_page, tables).withColumn(
                    "falha", lit(str(error))
                ),
                spec.position,
            )

    def read_validated() -> DataFrame:
        validated, digest = run_concurrently(file.spark, [parse_records, file.sha256])
        id_columns = {
            "id_arquivo": lit(None).cast("bigint"),
            "id_fonte": lit(source_id).cast("bigint"),
        }
        return validated.withColumns(
            {**id_columns, "nome_arquivo": lit(file.name), "hash_arquivo": lit(digest)}
        )

    def overwrite_partition(changes: Transaction, accepted: DataFrame) -> WriteResult:
        return WriteResult(
            changes.replace_partition(
                table, accepted.drop("id_arquivo"), {"nome_arquivo": file.name}
            )
        )

    with bounded_tasks(warehouse.spark, file.size):
        return replace(spec, staged=table).load_checked(
            warehouse, read_validated, overwrite_partition, table
        )
