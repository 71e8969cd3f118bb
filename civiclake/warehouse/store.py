"""A Parquet table store with atomic commits.

Plain Parquet supports neither merges nor safe overwrites during reads. Every write therefore goes to a new directory,
`<root>/<table>/write_id=<id>/`, and a small versioned JSON manifest in `<root>/_commits/` lists the directories that
make up each table. Readers use the latest manifest, so a job that fails before committing has no visible effect. Data
is never overwritten or deleted. Only one process may write to a warehouse at a time.
"""

import json
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import StructType

from civiclake.scratch import new_scratch_path, observe_metrics

# Compaction threshold: a partition with this many directories is compacted before the next append to it.
CROWDED_FOLDERS = 32

_COMMIT_LOCK = threading.RLock()
# Partitioned writes already require a sort. Also sorting by municipality lets lookups skip most of each file.
_LOOKUP_COLUMN = "codigo_ibge"


class WriteLayout(NamedTuple):
    """A table's global sort order and Parquet writer options."""

    order_by: Sequence[str]
    options: Mapping[str, object]


class Warehouse(Mapping[str, DataFrame]):
    """A mapping of names to the committed tables under `root`, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._last_seen = {"version": 0, "tables": {}, "marks": {}}

    def __getitem__(self, name: str) -> DataFrame:
        return self._scan(name, self._state()["tables"][name])

    def __contains__(self, name: object) -> bool:
        return name in self._state()["tables"]

    def __iter__(self) -> Iterator[str]:
        return iter(self._state()["tables"])

    def __len__(self) -> int:
        return len(self._state()["tables"])

    def mark(self, name: str, default=None):
        """Return a progress marker that was committed atomically with the data."""
        return self._state()["marks"].get(name, default)

    def marks(self, prefix: str) -> dict:
        return {
            name: value
            for name, value in self._state()["marks"].items()
            if name.startswith(prefix)
        }

    def last_writes(self, name: str) -> dict[str, str]:
        """Map each partition, such as "ano=2024", to its latest write ID. An unpartitioned table uses the key ""."""
        folders = self._state()["tables"].get(name, {}).get("folders", [])
        return {_parse_partition(folder): _parse_write_id(folder) for folder in folders}

    def partition_columns(self, name: str) -> list[str]:
        return self._state()["tables"][name]["partition_by"]

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's writes atomically. Nothing is committed if the block raises."""
        txn = Transaction(self)
        yield txn
        txn.commit()

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return its committed contents."""
        with self.transaction() as txn:
            txn.replace(name, rows, partition_by)
        return self[name]

    def set_mark(self, name: str, value) -> None:
        """Commit a progress marker in its own transaction."""
        with self.transaction() as txn:
            txn.set_mark(name, value)

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temp view, replacing "/" in its name with "_"."""
        for name, table in self._state()["tables"].items():
            self._scan(name, table).createOrReplaceTempView(
                f"`{name.replace('/', '_')}`"
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced write directories, which a retention job can delete while no load is running."""
        unreferenced_paths = []
        for name, table in self._state()["tables"].items():
            active_write_ids = set(map(_parse_write_id, table["folders"]))
            write_paths = (
                status.getPath() for status in self._glob(f"{name}/write_id=*")
            )
            unreferenced_paths += [
                path.toString()
                for path in write_paths
                if _parse_write_id(path.getName()) not in active_write_ids
            ]
        return unreferenced_paths

    def _rewrite_crowded(
        self, name: str, partitions: set[str], layout: WriteLayout | None
    ) -> None:
        """Compact those `partitions` that reached the threshold. No rows change, so this commits separately."""
        with _COMMIT_LOCK, self.transaction() as txn:
            table = self._state()["tables"].get(name, {"folders": []})
            folder_counts = Counter(
                partition
                for partition in map(_parse_partition, table["folders"])
                if partition in partitions
            )
            if folders_to_compact := [
                folder
                for folder in table["folders"]
                if folder_counts[_parse_partition(folder)] >= CROWDED_FOLDERS
            ]:
                df = self._scan(name, {**table, "folders": folders_to_compact})
                txn.replace_partitions(name, df, table["partition_by"], layout=layout)

    def _scan(self, name: str, table: dict) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return self.spark.createDataFrame([], schema).limit(0)
        base_path = f"{self.root}/{name}"
        columns = schema.fieldNames()
        reader = self.spark.read.schema(schema.add("write_id", "string")).option(
            "basePath", base_path
        )
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in table["folders"]))
        return df.selectExpr(*(f"`{column}`" for column in columns))

    def _written(
        self, name: str, write_id: str, schema: StructType, partition_by: Sequence[str]
    ) -> dict:
        """Build the table metadata for the output of a single write."""
        folder = f"write_id={write_id}"
        leaf_statuses = self._glob(
            "/".join([name, folder, *(f"{column}=*" for column in partition_by)])
        )
        folders = [
            folder + status.getPath().toString().partition(folder)[2]
            for status in leaf_statuses
        ]
        return {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "folders": folders,
        }

    def _glob(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path(f"{self.root}/{pattern}")) or []

    def _state(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        state = self._last_seen
        version = state["version"]
        while self._files.exists(self._commit_file(version + 1)):
            stride = 1
            while self._files.exists(self._commit_file(version + 2 * stride)):
                stride *= 2
            version += stride
        if version > state["version"]:
            with closing(self._files.open(self._commit_file(version))) as stream:
                state = self._last_seen = json.loads(stream.readAllBytes())
        return state

    def _commit_file(self, version: int):
        return self._path(f"{self.root}/_commits/{version:012d}.json")

    def _save_state(self, state: dict) -> None:
        temp_path = self._path(f"{self.root}/_commits/{uuid.uuid4().hex}.draft")
        commit_path = self._commit_file(state["version"])
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(state).encode())
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(
                f"Another process is writing to the warehouse at {self.root}"
            )
        self._last_seen = state


class _PendingWrite(NamedTuple):
    name: str
    table: dict
    # Predicate selecting the existing directories to retain; None for a full overwrite.
    remains: Callable[[str], bool] | None


class Transaction:
    """Staged writes that are invisible to readers until `commit`. Most write methods return their row count."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._writes: list[_PendingWrite] = []
        self._marks: dict = {}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        layout: WriteLayout | None = None,
        gather: bool = True,
    ) -> int:
        """Overwrite the table with `rows`.

        If `gather` is false, rows are not shuffled by partition: each task writes a file per partition it has rows for.
        """
        table, row_count = self._write(name, rows, partition_by, layout, gather)
        self._writes.append(_PendingWrite(name, table, None))
        return row_count

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        layout: WriteLayout | None = None,
    ) -> int:
        """Append `rows` to the table, creating it if it does not exist."""
        table, row_count = self._write(name, rows, partition_by, layout)
        self.warehouse._rewrite_crowded(
            name, set(map(_parse_partition, table["folders"])), layout
        )
        self._writes.append(_PendingWrite(name, table, lambda _: True))
        return row_count

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        emptied: Iterable[int] = (),
        layout: WriteLayout | None = None,
    ) -> int:
        """Overwrite the partitions present in `rows` and those whose first partition value is in `emptied`.

        Other partitions are neither read nor rewritten.
        """
        table, row_count = self._write(name, rows, partition_by, layout)
        replaced_partitions = {
            *map(_parse_partition, table["folders"]),
            *(f"{partition_by[0]}={value}" for value in emptied),
        }
        self._writes.append(
            _PendingWrite(name, table, _exclude_partitions(replaced_partitions))
        )
        return row_count

    def replace_partition(
        self, name: str, rows: DataFrame, partition: Mapping[str, object]
    ) -> int:
        """Like `replace_partitions`, for rows that all belong to one `partition`, given as {column: value}.

        Avoids a shuffle and a sort: each task writes its rows to its own file in input order.
        """
        table, row_count = self._write(
            name, rows, list(partition), None, constants=partition
        )
        self._writes.append(
            _PendingWrite(
                name,
                table,
                _exclude_partitions(set(map(_parse_partition, table["folders"]))),
            )
        )
        return row_count

    def replace_sifted(
        self,
        name: str,
        rows: DataFrame,
        condition: str,
        columns: Sequence[str],
        partition_by: Sequence[str],
        aggregates: Mapping[str, str],
        whole: bool = False,
        gather: bool = True,
    ) -> tuple[DataFrame, dict]:
        """Split and write `rows` in a single pass, committing the `columns` of rows that match the SQL `condition`.

        Overwrites the entire table if `whole` is true, otherwise every partition present in `rows`. Returns the
        rejected rows, which are written alongside the table, and the named SQL `aggregates` over all input rows.
        """
        accepted_write_id = uuid.uuid4().hex
        rejected_write_id = uuid.uuid4().hex
        routed_df = rows.withColumn(
            "write_id",
            when(expr(condition), accepted_write_id).otherwise(rejected_write_id),
        )
        metrics = _write_parquet(
            routed_df,
            f"{self.warehouse.root}/{name}",
            ["write_id", *partition_by],
            aggregates,
            None,
            gather,
        )
        accepted_table = self.warehouse._written(
            name, accepted_write_id, rows.select(*columns).schema, partition_by
        )
        rejected_table = self.warehouse._written(
            name, rejected_write_id, rows.schema, partition_by
        )
        input_partitions = set(
            map(_parse_partition, accepted_table["folders"] + rejected_table["folders"])
        )
        self._writes.append(
            _PendingWrite(
                name,
                accepted_table,
                None if whole else _exclude_partitions(input_partitions),
            )
        )
        return self.warehouse._scan(name, rejected_table), metrics

    def set_mark(self, name: str, value) -> None:
        """Stage a JSON-serializable progress marker to commit with the writes. None deletes the marker."""
        self._marks[name] = value

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.warehouse._scan(name, self._next_state()["tables"][name])

    def commit(self) -> None:
        """Atomically commit all staged writes and markers."""
        if self._writes or self._marks:
            with _COMMIT_LOCK:
                self.warehouse._save_state(self._next_state())
            self._writes, self._marks = [], {}

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        layout: WriteLayout | None,
        gather: bool = True,
        constants: Mapping[str, object] | None = None,
    ) -> tuple[dict, int]:
        write_id = uuid.uuid4().hex
        folder = f"{self.warehouse.root}/{name}/write_id={write_id}"
        metrics = _write_parquet(
            rows, folder, partition_by, {"rows": "count(*)"}, layout, gather, constants
        )
        table = self.warehouse._written(name, write_id, rows.schema, partition_by)
        return table if metrics["rows"] else {**table, "folders": []}, metrics["rows"]

    def _next_state(self) -> dict:
        state = self.warehouse._state()
        tables = dict(state["tables"])
        for name, table, should_retain in list(self._writes):
            retained_folders = []
            if should_retain and name in tables:
                if _schema_and_partitioning(tables[name]) != _schema_and_partitioning(
                    table
                ):
                    raise ValueError(
                        f"{name} is stored as {_schema_and_partitioning(tables[name])}, not as {_schema_and_partitioning(table)}"
                    )
                retained_folders = list(filter(should_retain, tables[name]["folders"]))
            tables[name] = {**table, "folders": retained_folders + table["folders"]}
        marks = {
            name: value
            for name, value in (state["marks"] | self._marks).items()
            if value is not None
        }
        return {"version": state["version"] + 1, "tables": tables, "marks": marks}


def _write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    aggregates: Mapping[str, str],
    layout: WriteLayout | None = None,
    gather: bool = True,
    constants: Mapping[str, object] | None = None,
) -> dict:
    sort_columns = []
    if layout:
        sort_columns = [*partition_by, *layout.order_by]
        rows = rows.repartitionByRange(*sort_columns)
    elif partition_by and not constants:
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        sort_columns = (
            [*partition_by, _LOOKUP_COLUMN] if _LOOKUP_COLUMN in rows.columns else []
        )
        rows = rows.hint("rebalance", *partition_by) if gather else rows
    observed_df, observation = observe_metrics(rows, aggregates)
    if constants:
        # The writer skips its sort for literal partition columns, but only detects literals added after the observation.
        observed_df = observed_df.withColumns(
            {column: lit(value) for column, value in constants.items()}
        )
    writer = (
        observed_df.sortWithinPartitions(*sort_columns) if sort_columns else observed_df
    ).write
    writer.options(**layout.options if layout else {}).parquet(
        path, "append", list(partition_by) or None
    )
    return observation.get


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0].removeprefix("write_id=")


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _exclude_partitions(partitions: set[str]) -> Callable[[str], bool]:
    return lambda folder: partitions.isdisjoint(
        (_parse_partition(folder), _parse_partition(folder).partition("/")[0])
    )


def _schema_and_partitioning(table: dict) -> tuple[str, list[str]]:
    return StructType.fromJson(table["schema"]).simpleString(), table["partition_by"]
