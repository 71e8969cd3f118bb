"""Audit logging for loads: one report per run in `RUN_LOG`, plus the star schema's load log, `LOAD_LOG`.

A load commits its report as a mark in the same transaction as its rows. `publish_runs` then copies pending reports to
both tables in batches. A run that read landed files gets one load log row per file, with the file's hash.
The load log never rejects a row, even one from an unknown source.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, to_date

from civiclake.functions.dates import timestamp_ntz_literal, utc_now
from civiclake.operators.joins import union_all
from civiclake.operators.merge import add_surrogate_ids
from civiclake.scratch import observe_metrics
from civiclake.session import run_concurrently
from civiclake.sources.inputs import Inputs
from civiclake.sources.literals import create_literal_df
from civiclake.warehouse.conform import apply_defaults
from civiclake.warehouse.schema import TABLES
from civiclake.warehouse.store import Transaction, Warehouse

SUCCEEDED = "Sucesso"
PARTIAL = "Parcial"
FAILED = "Falha"

RUN_LOG = "audit/execucoes"
FILE_AUDIT = "audit/cargas_por_arquivo"
LOAD_LOG = "controle_carga"
# The source recorded in the load log for runs that read no landed files.
INTERNAL_SOURCE = {
    "id_fonte": -1,
    "codigo": "(interna)",
    "nome": "Cargas do próprio armazém",
}

_ADOPTED_RUNS = "audit/cargas_adotadas"
_UNPOSTED = "unposted/"
_LAST_ID = "last id/controle_carga"
_COUNT_COLUMNS = (
    "registros_brutos",
    "registros_inseridos",
    "registros_atualizados",
    "registros_erros",
)
_RUN_LOG_SCHEMA = """
    id_execucao string, tabela_destino string, inicio timestamp_ntz, fim timestamp_ntz,
    registros_brutos bigint, registros_carregados bigint, registros_substituidos bigint, registros_erros bigint,
    registros_inseridos bigint, registros_atualizados bigint, status string, erro_mensagem string, arquivos bigint"""

_publish_locks: dict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass
class LoadReport:
    """Metrics and status of one load run, stored as a row in the run log.

    Every source record (`brutos`) is either loaded (`carregados`), superseded (`substituidos`) or rejected (`erros`).
    `inseridos` and `atualizados` count target table rows, and `arquivos` counts the landed files read.
    """

    tabela_destino: str
    id_execucao: str = field(default_factory=lambda: uuid.uuid4().hex)
    inicio: datetime = field(default_factory=utc_now)
    fim: datetime | None = None
    registros_brutos: int = 0
    registros_carregados: int = 0
    registros_substituidos: int = 0
    registros_erros: int = 0
    registros_inseridos: int = 0
    registros_atualizados: int = 0
    status: str = FAILED
    erro_mensagem: str | None = None
    arquivos: int = 0


def record_run(changes: Transaction, report: LoadReport) -> None:
    """Set the run's end time and add its report to the `changes` transaction."""
    report.fim = utc_now()
    timestamps = {"inicio": str(report.inicio), "fim": str(report.fim)}
    changes.set_mark(_UNPOSTED + report.id_execucao, asdict(report) | timestamps)


def record_files(
    changes: Transaction,
    report: LoadReport,
    records: DataFrame,
    position: str,
    target: str,
) -> None:
    """Append one `FILE_AUDIT` row per file in the validated `records`, with `target` as the destination table.

    Files are read in parallel, so each row records the elapsed time of the whole load so far.
    """
    status_expr = f"CASE WHEN falha IS NOT NULL THEN '{FAILED}' WHEN rejeitados > 0 THEN '{PARTIAL}' ELSE '{SUCCEEDED}' END"
    file_counts = records.groupBy(
        "id_arquivo", "id_fonte", "nome_arquivo", "hash_arquivo", "falha"
    ).agg(
        count(position).alias("lidos"),
        expr(f"count({position}) FILTER (WHERE motivo IS NOT NULL) AS rejeitados"),
    )
    audit_rows = file_counts.selectExpr(
        "id_arquivo",
        "id_fonte",
        f"'{target}' AS tabela_destino",
        "nome_arquivo AS arquivo_origem",
        "hash_arquivo",
        "lidos AS registros_brutos",
        "lidos - rejeitados AS registros_inseridos",
        "0L AS registros_atualizados",
        "rejeitados AS registros_erros",
        f"{status_expr} AS status",
        "falha AS erro_mensagem",
        f"{round((utc_now() - report.inicio).total_seconds())} AS duracao_segundos",
        f"'{report.id_execucao}' AS id_execucao",
    )
    report.arquivos = changes.append(
        FILE_AUDIT,
        audit_rows.withColumn("executado_em", timestamp_ntz_literal(utc_now())),
    )


def publish_runs(warehouse: Warehouse) -> None:
    """Copy committed reports to both logs. If another thread holds the lock, that thread publishes them instead."""
    while warehouse.marks(_UNPOSTED) and _publish_locks[warehouse.root].acquire(
        blocking=False
    ):
        try:
            _publish_reports(warehouse, warehouse.marks(_UNPOSTED))
        finally:
            _publish_locks[warehouse.root].release()


@contextmanager
def posted_together(warehouse: Warehouse) -> Iterator[None]:
    """Publish the block's runs in a single batch on exit, even if it raises."""
    try:
        with _publish_locks[warehouse.root]:
            yield
    finally:
        publish_runs(warehouse)


def _publish_reports(warehouse: Warehouse, reports: dict[str, dict]) -> None:
    runs = create_literal_df(warehouse.spark, reports.values(), _RUN_LOG_SCHEMA)
    entries = runs.filter("arquivos = 0").selectExpr(
        f"{INTERNAL_SOURCE['id_fonte']} AS id_fonte",
        "tabela_destino",
        *_COUNT_COLUMNS,
        "timestampdiff(SECOND, inicio, fim) AS duracao_segundos",
        "status",
        "erro_mensagem",
        "fim AS executado_em",
    )
    if file_run_ids := [
        report["id_execucao"] for report in reports.values() if report["arquivos"]
    ]:
        entries = union_all(
            [
                warehouse[FILE_AUDIT].filter(col("id_execucao").isin(file_run_ids)),
                entries,
            ]
        )
    with_ids = add_surrogate_ids(entries, "id", warehouse.mark(_LAST_ID, 0) + 1)
    with warehouse.transaction() as changes:
        log_rows = with_ids.withColumn("data_referencia", to_date("executado_em"))
        run_concurrently(
            warehouse.spark,
            [
                partial(changes.append, RUN_LOG, runs),
                partial(_append_to_load_log, changes, log_rows),
            ],
        )
        for name in reports:
            changes.set_mark(name, None)


def _append_to_load_log(changes: Transaction, entries: DataFrame) -> None:
    table = TABLES[LOAD_LOG]
    typed_columns = (
        col(column.name).try_cast(column.type).alias(column.name)
        for column in table.fields
    )
    rows, observation = observe_metrics(
        apply_defaults(entries, table, utc_now()).select(*typed_columns),
        {"last_id": "max(id)"},
    )
    if changes.append(LOAD_LOG, rows):
        changes.set_mark(_LAST_ID, observation.get["last_id"])


def import_runs(warehouse: Warehouse, controle_carga: DataFrame) -> None:
    """Append the source log's unimported runs to the load log. Ids are offset to avoid collisions, preserving order."""
    new_runs = _filter_unimported_runs(warehouse, controle_carga)
    last_id = warehouse.mark(_LAST_ID)
    first_id = new_runs.agg(F.min("id")).first()[0]
    if first_id is None and LOAD_LOG in warehouse:
        return
    id_offset = 0 if None in (first_id, last_id) else max(last_id + 1 - first_id, 0)
    with warehouse.transaction() as changes:
        _append_to_load_log(changes, new_runs.withColumn("id", col("id") + id_offset))
        changes.append(_ADOPTED_RUNS, new_runs.select("id"))


def _filter_unimported_runs(
    warehouse: Warehouse, controle_carga: DataFrame
) -> DataFrame:
    if _ADOPTED_RUNS not in warehouse:
        return controle_carga
    return controle_carga.join(warehouse[_ADOPTED_RUNS], "id", "left_anti")


def known_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Return the runs in the source table `controle_carga`, plus the warehouse's if `warehouse_dir` is given."""
    source_runs = Inputs(spark, data_dir).or_empty(LOAD_LOG)
    if warehouse_dir is None or LOAD_LOG not in (
        warehouse := Warehouse(spark, warehouse_dir)
    ):
        return source_runs
    return _filter_unimported_runs(warehouse, source_runs).unionByName(
        warehouse[LOAD_LOG]
    )
