"""Shared load pipeline: extract, transform, quarantine and load, with an audit record on success or failure."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from civiclake.loads.audit import (
    FAILED,
    PARTIAL,
    SUCCEEDED,
    LoadReport,
    publish_runs,
    record_run,
)
from civiclake.operators.constraints import ConstraintViolation, require_unique
from civiclake.operators.joins import null_safe_join
from civiclake.operators.merge import INSERTED, UPDATED
from civiclake.scratch import materialize_with_metrics, spill_with_metrics
from civiclake.session import bounded_tasks, run_concurrently
from civiclake.warehouse.store import Transaction, Warehouse

logger = logging.getLogger(__name__)

AuditHook = Callable[[Transaction, LoadReport, DataFrame], None]


class WriteResult(NamedTuple):
    """Inserted and updated row counts of a load step, and its `upsert` result, if any."""

    inserted: int = 0
    updated: int = 0
    merged: DataFrame | None = None


class LoadResult(NamedTuple):
    """A completed load's report, its transformed rows (including rejected ones), and its `upsert` result, if any."""

    report: LoadReport
    checked: DataFrame
    merged: DataFrame | None


class BulkLoadResult(NamedTuple):
    """A completed bulk load's report and rejected rows."""

    report: LoadReport
    refused: DataFrame


def write_merged(
    txn: Transaction,
    table: str,
    merged_df: DataFrame,
    partition_by: Sequence[str] = (),
    whole: bool = False,
) -> WriteResult:
    """Write an `upsert` result, dropping its last column, which holds the merge action.

    Only partitions with inserted or updated rows are rewritten, unless `whole` is set or the table does not exist.
    """
    action_col = merged_df.columns[-1]
    is_changed = f"{action_col} IN ('{INSERTED}', '{UPDATED}')"
    merged_df, counts = materialize_with_metrics(
        merged_df,
        inserted=f"count_if({action_col} = '{INSERTED}')",
        updated=f"count_if({action_col} = '{UPDATED}')",
    )
    output_df = merged_df.drop(action_col)
    if whole or table not in txn.warehouse:
        txn.replace(table, output_df, partition_by)
    elif partition_by:
        changed_partitions = (
            merged_df.filter(is_changed).select(*partition_by).distinct()
        )
        txn.replace_partitions(
            table,
            null_safe_join(output_df, changed_partitions, partition_by, "left_semi"),
            partition_by,
        )
    elif any(counts.values()):
        txn.replace(table, output_df)
    return WriteResult(**counts, merged=merged_df)


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from `table`."""
    return f"quarantine/{table}"


def run_load(
    warehouse: Warehouse,
    table: str,
    extract: Callable[[], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    load: Callable[[Transaction, DataFrame], WriteResult],
    reject_condition: str = "motivo IS NOT NULL",
    records: str = "1",
    strict: bool = False,
    quarantine: str | None = None,
    audit: AuditHook | None = None,
) -> LoadResult:
    """Run a load into `table`, committing its data, quarantined rows and report in one transaction.

    The transformed rows are materialized once in a scratch table. Rows matching the SQL `reject_condition` go to
    `quarantine` (by default the table's own quarantine), or fail the load if `strict` is set. `load` writes the valid
    rows, while `audit` receives all rows. `records` is a SQL expression for the number of source records per
    transformed row. A failure modifies no data table; it is recorded as a failed run and re-raised.
    """
    with _audited_transaction(warehouse, table) as (txn, report):
        checked_df, counts = spill_with_metrics(
            transform(extract()), **_count_expressions(reject_condition, records)
        )
        steps = [
            lambda: load(txn, checked_df.filter(f"({reject_condition}) IS NOT TRUE"))
        ]
        if _record_counts_and_check_rejections(report, counts, strict):
            rejected_df = _select_rejected_rows(checked_df, reject_condition, report)
            steps.append(
                lambda: txn.append(
                    quarantine or quarantine_table_name(table), rejected_df
                )
            )
        if audit:
            steps.append(lambda: audit(txn, report, checked_df))
        write_result = run_concurrently(warehouse.spark, steps)[0]
        report.registros_inseridos, report.registros_atualizados, merged_df = (
            write_result
        )
    return LoadResult(report, checked_df, merged_df)


def run_bulk_load(
    warehouse: Warehouse,
    table: str,
    build_checked_df: Callable[[], DataFrame],
    columns: Sequence[str] | Callable[[DataFrame], Sequence[str]],
    partition_by: Sequence[str],
    reject_condition: str = "motivo IS NOT NULL",
    records: str = "1",
    superseded_expr: str = "0",
    strict: bool = False,
    whole: bool = False,
    unique_key: Sequence[str] = (),
    audit: AuditHook | None = None,
    gather: bool = True,
) -> BulkLoadResult:
    """Like `run_load`, but write directly to the table's directory, for fact tables too large to write twice.

    The `columns` of the valid rows from `build_checked_df` overwrite the entire table if `whole` is set. Otherwise they
    overwrite every partition in the batch, even one whose rows were all rejected. `records` and `superseded_expr` are
    SQL expressions for the number of source records a row represents and supersedes; a row representing none is not
    stored. A duplicate `unique_key` fails the load. `audit` runs before the commit: it receives the rows that are not
    stored, and can read the others from the transaction. For `gather`, see `Transaction.replace`.
    """
    store_condition = f"({reject_condition}) IS NOT TRUE AND {records} > 0"
    metrics = {
        "stored": f"count_if({store_condition})",
        "superseded": f"coalesce(sum({superseded_expr}), 0)",
    }
    with _audited_transaction(warehouse, table) as (txn, report):
        df = build_checked_df()
        stored_columns = columns(df) if callable(columns) else columns
        excluded_df, counts = txn.replace_sifted(
            table,
            df,
            store_condition,
            stored_columns,
            partition_by,
            metrics | _count_expressions(reject_condition, records),
            whole,
            gather,
        )
        if unique_key:
            require_unique(txn.read(table), [unique_key], table)
        steps = [partial(audit, txn, report, excluded_df)] if audit else []
        if _record_counts_and_check_rejections(report, counts, strict):
            steps.append(
                partial(
                    txn.append,
                    quarantine_table_name(table),
                    _select_rejected_rows(excluded_df, reject_condition, report),
                )
            )
        run_concurrently(warehouse.spark, steps)
        report.registros_brutos += counts["superseded"]
        report.registros_inseridos, report.registros_substituidos = (
            counts["stored"],
            counts["superseded"],
        )
    return BulkLoadResult(report, excluded_df.filter(reject_condition))


def _count_expressions(reject_condition: str, records: str) -> dict[str, str]:
    return {
        "raw": f"coalesce(sum({records}), 0)",
        "errors": f"coalesce(sum(if({reject_condition}, {records}, 0)), 0)",
        "quarantined": f"count_if({reject_condition})",
    }


def _record_counts_and_check_rejections(
    report: LoadReport, counts: dict, strict: bool
) -> bool:
    """Record the `_count_expressions` metrics and return whether any rows were rejected; if so, raise when `strict`."""
    report.registros_brutos, report.registros_erros = counts["raw"], counts["errors"]
    if strict and counts["quarantined"]:
        raise ConstraintViolation(
            f"{counts['quarantined']} rows break the constraints of {report.tabela_destino}"
        )
    report.status = PARTIAL if counts["quarantined"] else SUCCEEDED
    return report.status == PARTIAL


def _select_rejected_rows(
    df: DataFrame, reject_condition: str, report: LoadReport
) -> DataFrame:
    return df.filter(reject_condition).withColumn(
        "id_execucao", lit(report.id_execucao)
    )


@contextmanager
def _audited_transaction(
    warehouse: Warehouse, table: str
) -> Iterator[tuple[Transaction, LoadReport]]:
    report = LoadReport(table)
    try:
        with bounded_tasks(warehouse.spark), warehouse.transaction() as txn:
            yield txn, report
            valid_count = report.registros_brutos - report.registros_erros
            report.registros_carregados = valid_count - report.registros_substituidos
            record_run(txn, report)
    except Exception as error:
        _record_failure(warehouse, report, error)
        raise
    logger.info("%s", report)
    publish_runs(warehouse)


def _record_failure(warehouse: Warehouse, report: LoadReport, error: Exception) -> None:
    report.registros_carregados = report.registros_inseridos = (
        report.registros_atualizados
    ) = report.arquivos = 0
    report.status, report.erro_mensagem = FAILED, f"{type(error).__name__}: {error}"
    try:
        with warehouse.transaction() as txn:
            record_run(txn, report)
        publish_runs(warehouse)
    except Exception:
        logger.exception(
            "The failure of the load into %s could not be recorded",
            report.tabela_destino,
        )
    logger.error("%s", report)
