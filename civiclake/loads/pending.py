"""Incrementally load the landed files that have not been loaded yet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from civiclake.loads.amendments import AMENDMENT_FILES, add_deliveries
from civiclake.loads.audit import LOAD_LOG, import_runs, publish_runs, posted_together
from civiclake.loads.files import get_latest_deliveries, filter_pending
from civiclake.loads.finances import ACCOUNT_FILES, merge_accounts
from civiclake.loads.municipalities import (
    BOUNDARY_FILES,
    LOCALITY_FILES,
    merge_localities,
    store_boundaries,
)
from civiclake.loads.works import WORK_FILES, merge_work_records
from civiclake.operators.joins import lookup, with_exists_flag
from civiclake.operators.merge import next_id
from civiclake.scratch import spill, spill_with_metrics
from civiclake.session import run_concurrently
from civiclake.sources.inputs import PAGES_TABLE, Inputs
from civiclake.sources.landing import get_landed_files
from civiclake.staging import FILE_NAME_KEY
from civiclake.warehouse.deliveries import DELIVERED
from civiclake.warehouse.rebuild import apply_delivery
from civiclake.warehouse.store import Warehouse

_FILE_LOADS = (
    (LOCALITY_FILES, merge_localities),
    (BOUNDARY_FILES, store_boundaries),
    (AMENDMENT_FILES, add_deliveries),
    (ACCOUNT_FILES, merge_accounts),
    (WORK_FILES, merge_work_records),
)


def load_pending_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every pending file according to its layout and return the runs added to the warehouse's load log.

    The log is seeded from the source table `controle_carga`. A file that fails or has rejected records stays `pendente`
    and is retried on the next run; retries never duplicate or revert records. Files with unknown layouts are skipped.
    If the star schema has been built, the files are then applied to it as a delivery.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    tables = Inputs(spark, data_dir)
    publish_runs(warehouse)
    import_runs(warehouse, tables.or_empty(LOAD_LOG))
    latest_deliveries, _ = spill(get_latest_deliveries(get_landed_files(tables)))
    pending, metrics = spill_with_metrics(
        filter_pending(latest_deliveries, warehouse[LOAD_LOG]),
        layouts="collect_set(conjunto)",
    )
    first_run_id = next_id(warehouse[LOAD_LOG], "id")

    landing_tables = (name for name in ("arquivos", PAGES_TABLE) if name in tables)
    delivery = {
        name: tables[name].join(pending.select("id"), "id", "left_semi")
        for name in landing_tables
    }
    files_to_load = get_landed_files(delivery)
    load_jobs = (
        partial(load, warehouse, tables, files_to_load)
        for spec, load in _FILE_LOADS
        if spec.layout in metrics["layouts"]
    )
    with posted_together(warehouse):
        run_concurrently(spark, load_jobs)

    load_log = warehouse[LOAD_LOG]
    file_key = ["id_fonte", "arquivo_origem"]
    if f"{DELIVERED}arquivos" in warehouse:
        apply_delivery(warehouse, delivery)
    attempts = load_log.groupBy(*file_key).agg(expr("count(*) AS tentativas"))
    new_runs = lookup(load_log.filter(col("id") >= first_run_id), attempts, file_key)
    return with_exists_flag(
        new_runs,
        filter_pending(latest_deliveries, load_log)
        .select(*FILE_NAME_KEY)
        .toDF(*file_key),
        "pendente",
    ).selectExpr(
        "id_fonte",
        "arquivo_origem",
        "hash_arquivo",
        "tabela_destino",
        "bigint(registros_brutos) AS registros_brutos",
        "bigint(registros_erros) AS registros_erros",
        "status",
        "tentativas",
        "pendente",
    )
