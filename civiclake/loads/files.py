"""Fingerprint landed files and find those that still need loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from civiclake.functions.identifiers import fingerprint
from civiclake.loads.audit import known_runs
from civiclake.operators.joins import lookup, with_exists_flag
from civiclake.operators.latest import latest_per_key
from civiclake.operators.ordered import with_lag_columns
from civiclake.scratch import materialize
from civiclake.sources.inputs import Inputs
from civiclake.sources.landing import is_paged, get_landed_files
from civiclake.staging import FILE_NAME_KEY
from civiclake.warehouse.store import Warehouse

MANIFEST = "audit/manifesto"
FILE_VERSION_KEY = (*FILE_NAME_KEY, "hash_arquivo")


def with_fingerprint(files: DataFrame) -> DataFrame:
    """Add each file's size (`tamanho`) and hash (`hash_arquivo`). Call it before a shuffle to avoid shuffling contents.

    A paged file already has its size and hash from landing, and is represented by its first page.
    """
    fingerprint_columns = {
        "tamanho": expr("bigint(length(conteudo))"),
        "hash_arquivo": fingerprint("conteudo"),
    }
    if is_paged(files):
        return (
            files.filter("pagina IS NULL")
            .withColumns(fingerprint_columns)
            .unionByName(files.filter("pagina = 0"))
        )
    return files.withColumns(fingerprint_columns)


def file_manifest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish each file's fingerprint, its change status since the name's last delivery, and its first copy's id."""
    files = with_fingerprint(get_landed_files(Inputs(spark, data_dir)))
    fingerprints = materialize(
        files.select("id", *FILE_NAME_KEY, "tamanho", "hash_arquivo")
    )
    change_status = "CASE WHEN anterior IS NULL THEN 'novo' WHEN anterior = hash_arquivo THEN 'igual' ELSE 'alterado' END"
    with_previous_hash = with_lag_columns(
        fingerprints, FILE_NAME_KEY, "id", {"anterior": "hash_arquivo"}
    )
    first_ids = fingerprints.groupBy("hash_arquivo").agg(expr("min(id) AS primeiro_id"))
    manifest = lookup(
        with_previous_hash.selectExpr(
            *fingerprints.columns, f"{change_status} AS mudanca"
        ),
        first_ids,
        ["hash_arquivo"],
    )
    return Warehouse(spark, warehouse_dir).publish(MANIFEST, manifest)


def get_latest_deliveries(arquivos: DataFrame) -> DataFrame:
    """Return the id, layout and hash of the latest delivery of each file name."""
    return latest_per_key(
        with_fingerprint(arquivos).select("id", "conjunto", *FILE_VERSION_KEY),
        FILE_NAME_KEY,
    )


def filter_pending(
    latest_deliveries: DataFrame, load_log: DataFrame, force: bool = False
) -> DataFrame:
    """Filter the output of `get_latest_deliveries` to the files that need loading, as defined in `pending_files`."""
    runs = load_log.withColumnRenamed("arquivo_origem", "nome_arquivo")
    history = runs.groupBy(*FILE_NAME_KEY).agg(
        expr("count(*) AS runs"), expr("bool_or(status = 'Sucesso') AS loaded")
    )
    loaded_versions = (
        runs.filter("status = 'Sucesso'").select(*FILE_VERSION_KEY).distinct()
    )
    files = with_exists_flag(
        lookup(latest_deliveries, history, FILE_NAME_KEY), loaded_versions, "done"
    )
    reason = """CASE
        WHEN done THEN 'forcado' WHEN runs IS NULL THEN 'novo' WHEN loaded THEN 'alterado' ELSE 'repetir'
    END"""
    return (files if force else files.filter("NOT done")).selectExpr(
        *latest_deliveries.columns,
        "coalesce(runs, 0) AS tentativas",
        f"{reason} AS motivo",
    )


def pending_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Return the latest delivery of each file name, unless the load log has a successful run with the same hash.

    `motivo` is 'novo' (never attempted), 'alterado' (another version was loaded) or 'repetir' (no run succeeded). With
    `force`, loaded files are included as 'forcado'. If `warehouse_dir` is given, that warehouse's runs also count.
    """
    latest_deliveries = get_latest_deliveries(get_landed_files(Inputs(spark, data_dir)))
    return filter_pending(
        latest_deliveries, known_runs(spark, data_dir, warehouse_dir), force
    ).drop("conjunto")
