"""Ingest a source table published as CSV files too large for the landing area, such as a national export of votes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, get, input_file_name, isnull, when
from pyspark.sql.types import StructType

from civiclake.loads.audit import LoadReport
from civiclake.loads.runner import WriteResult, run_load
from civiclake.sources.csv_files import CsvLayout, Dialect, parse_csv_records, read_csv
from civiclake.sources.inputs import SOURCE_SCHEMAS
from civiclake.sources.large_files import PAGE_BYTES, read_csv_pages
from civiclake.warehouse.deliveries import DELIVERED, PARTITION_COLUMNS, store_delivered
from civiclake.warehouse.store import Transaction, Warehouse

# Fact tables with only scalar columns.
EXPORTED_TABLES = (
    "candidaturas",
    "votacao",
    "emendas",
    "obras",
    "financas",
    "demografia",
    "avaliacoes",
)


def import_csv(
    warehouse: Warehouse,
    table: str,
    path: str,
    encoding: str = "UTF-8",
    multiline: bool = False,
    dialect: Dialect = Dialect(),
    page_bytes: int = PAGE_BYTES,
) -> LoadReport:
    """Append the CSV records at `path` to the deliveries of `table`, for the next warehouse update.

    The header must match the table's columns in order, or the load fails. Records whose id was already delivered are
    skipped. A record is quarantined, with its file name, if it has the wrong number of fields, an unparsable value, or
    a missing id or year; `motivo` names the first invalid column.

    Spark cannot split a file whose fields span lines (`multiline`), so it is split into pages of about `page_bytes`
    that are read in parallel. In this mode columns may be in any order, but encoding errors fail the load.
    """
    columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SOURCE_SCHEMAS[table])
    }
    layout = CsvLayout(columns, "id", dialect, full_header=True)

    def extract() -> DataFrame:
        if multiline:
            return _parse_paged_records(
                read_csv_pages(warehouse.spark, path, dialect, encoding, page_bytes),
                layout,
            )
        return read_csv(warehouse.spark, path, layout, encoding).withColumn(
            "arquivo", input_file_name()
        )

    def validate(records: DataFrame) -> DataFrame:
        null_checks = (
            when(isnull(column), column)
            for column in ("id", *PARTITION_COLUMNS.get(table, ()))
        )
        reason = coalesce(get("erros", 0), *null_checks)
        return records.select(
            "texto", *columns, "erros", reason.alias("motivo"), "arquivo"
        )

    def load(changes: Transaction, accepted: DataFrame) -> WriteResult:
        return WriteResult(store_delivered(changes, table, accepted.select(*columns)))

    return run_load(warehouse, DELIVERED + table, extract, validate, load).report


def _parse_paged_records(pages: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse CSV pages. An unreadable page raises instead of being quarantined, because its record count is unknown."""
    is_record = (
        "nvl2(falha, raise_error(concat(arquivo, ': ', falha)), linha IS NOT NULL)"
    )
    records = parse_csv_records(pages, layout).filter(is_record)
    return records.withColumn("texto", expr("if(erros = array('campos'), texto, NULL)"))
