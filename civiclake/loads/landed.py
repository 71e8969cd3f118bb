"""Shared logic for loading landed files: validate records, write them to a staging table, and audit each file."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from civiclake.functions.dates import timestamp_ntz_literal, utc_now
from civiclake.functions.identifiers import fingerprint
from civiclake.loads.audit import LoadReport, record_files
from civiclake.loads.runner import (
    LoadResult,
    WriteResult,
    quarantine_table_name,
    run_bulk_load,
    run_load,
)
from civiclake.operators.joins import union_all
from civiclake.session import run_concurrently
from civiclake.sources.inputs import Tables
from civiclake.sources.landing import select_files_by_layout, is_paged
from civiclake.sources.large_files import parse_landed_files
from civiclake.warehouse.store import Transaction, Warehouse

LoadStep = Callable[[Transaction, DataFrame], WriteResult]

# Columns of a validated record that are stored only in the quarantine table.
_VALIDATION_COLUMNS = ("falha", "texto", "erros", "motivo")


@dataclass(frozen=True)
class FileLoadSpec:
    """Specification for loading the files of one `layout`.

    `check` parses files into records, sets `motivo` on rejected ones, and numbers them within their file in the column
    `position`. Accepted records are written to `staged` and merged into `table` on `key`. Rejected records go to the
    quarantine table of `staged`. `target` is the star schema table recorded in the load log.
    """

    layout: str
    check: Callable[[DataFrame, Tables], DataFrame]
    position: str
    staged: str
    table: str
    target: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def files(self, arquivos: DataFrame) -> DataFrame:
        """Return the landed files of this layout, with their hashes."""
        stored_hash_columns = ["hash_arquivo"] if is_paged(arquivos) else []
        return select_files_by_layout(arquivos, self.layout).withColumn(
            "hash_arquivo", coalesce(*stored_hash_columns, fingerprint("conteudo"))
        )

    def run(
        self,
        warehouse: Warehouse,
        tables: Tables,
        files: DataFrame,
        load: LoadStep,
        table: str | None = None,
    ) -> LoadResult:
        """Validate `files` and pass the accepted records, all with the same `data_carga`, to `load`."""
        return self.load_checked(
            warehouse, partial(self._checked, files, tables), load, table
        )

    def load_checked(
        self,
        warehouse: Warehouse,
        read_validated: Callable[[], DataFrame],
        load: LoadStep,
        table: str | None = None,
    ) -> LoadResult:
        """Like `run`, but for records that the caller reads and validates."""

        def load_accepted(changes: Transaction, rows: DataFrame) -> WriteResult:
            return load(
                changes,
                rows.filter(f"{self.position} IS NOT NULL").drop(*_VALIDATION_COLUMNS),
            )

        return run_load(
            warehouse,
            table or self.table,
            extract=read_validated,
            transform=_with_load_time,
            load=load_accepted,
            records=f"int({self.position} IS NOT NULL)",
            quarantine=quarantine_table_name(self.staged),
            audit=partial(record_files, position=self.position, target=self.target),
        )

    def restage(
        self, warehouse: Warehouse, tables: Tables, files: DataFrame
    ) -> LoadResult:
        """Overwrite `staged` with the accepted records of `files`, parsing and writing them only once."""

        def audit(
            changes: Transaction, report: LoadReport, unstaged: DataFrame
        ) -> None:
            record_files(
                changes,
                report,
                union_all([changes.read(self.staged), unstaged]),
                self.position,
                self.target,
            )

        report, rejected = run_bulk_load(
            warehouse,
            self.staged,
            lambda: _with_load_time(self._checked(files, tables)),
            columns=lambda validated: validated.drop(*_VALIDATION_COLUMNS).columns,
            partition_by=self.partition_by,
            records=f"int({self.position} IS NOT NULL)",
            whole=True,
            audit=audit,
            gather=False,
        )
        return LoadResult(report, union_all([warehouse[self.staged], rejected]), None)

    def stage(self, changes: Transaction, records: DataFrame) -> WriteResult:
        """Append the records that are not already in `staged`."""
        if self.staged not in changes.warehouse:
            return WriteResult(changes.replace(self.staged, records, self.partition_by))
        new_records = records.join(
            changes.warehouse[self.staged], ["id_arquivo", self.position], "left_anti"
        )
        return WriteResult(
            changes.append(
                self.staged, new_records.select(records.columns), self.partition_by
            )
        )

    def merge(
        self,
        warehouse: Warehouse,
        tables: Tables,
        arquivos: DataFrame,
        merge_step: LoadStep,
    ) -> LoadResult:
        """Stage the records of the landed files, then pass the full staged history of their keys to `merge_step`.

        This prevents a late-arriving or reloaded file from overwriting newer data.
        """

        def load(changes: Transaction, records: DataFrame) -> WriteResult:
            if self.staged not in warehouse:
                steps = (
                    partial(step, changes, records) for step in (merge_step, self.stage)
                )
                return run_concurrently(warehouse.spark, steps)[0]
            self.stage(changes, records)
            batch = changes.read(self.staged)
            if self.table in warehouse:
                batch = batch.join(records, list(self.key), "left_semi")
            return merge_step(changes, batch)

        return self.run(warehouse, tables, self.files(arquivos), load)

    def _checked(self, files: DataFrame, tables: Tables) -> DataFrame:
        return parse_landed_files(
            files, lambda subset: self.check(subset, tables), self.position
        )


def _with_load_time(records: DataFrame) -> DataFrame:
    return records.withColumn("data_carga", timestamp_ntz_literal(utc_now()))
