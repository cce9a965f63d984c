"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so every write goes to a new folder, and a versioned JSON file
under `_commits` lists the folders that make up each table. A job that fails before committing
publishes nothing. The commit file also records each job's progress, which makes reruns idempotent.
Files are never deleted, and a warehouse supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmart.operators.pruning import build_range_predicate
from sheetmart.operators.sizes import estimate_size_bytes, fits_broadcast
from sheetmart.sources.files import SharedPath
from sheetmart.sources.scratch import create_scratch_path

# Compact a table once its number of merged or appended folders reaches these limits.
MAX_PENDING_MERGES = 32
MAX_APPENDED_FOLDERS = 32
# A full rewrite is only worth its cost once merged data reaches this fraction of appended data.
REWRITE_THRESHOLD = 0.25

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. Rows in `merged` folders supersede older rows with the same `key`."""

    schema: dict
    appended: list[str] = field(default_factory=list)
    merged: list[str] = field(default_factory=list)
    key: str | None = None

    @property
    def is_crowded(self) -> bool:
        """Whether the table has enough folders to need compaction."""
        return (
            len(self.merged) >= MAX_PENDING_MERGES
            or len(self.appended) >= MAX_APPENDED_FOLDERS
        )

    def rows(
        self,
        spark: SparkSession,
        root: str,
        pick: RowFilter | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, resolving upserts and deletes at read time (merge-on-read)."""
        df = self.scan(spark, root, self.appended + self.merged).filter(
            "_deleted IS NULL"
        )
        can_prune = near is not None and (self.key, "bigint") in df.dtypes
        in_range = (
            build_range_predicate(self.key, near)
            if can_prune and not fits_broadcast(df)
            else F.lit(True)
        )
        df = pick(df.filter(in_range)) if pick else df.filter(in_range)
        if self.merged:
            latest_versions = self.scan(spark, root, self.merged).filter(in_range)
            latest_versions = (
                latest_versions.groupBy(self.key).max("_version").toDF("_key", "_newer")
            )
            is_older = F.coalesce("_version", F.lit(0)) < F.col("_newer")
            df = df.join(
                latest_versions,
                (F.col(self.key) == F.col("_key")) & is_older,
                "left_anti",
            )
        return df.drop("_version", "_deleted")

    def scan(self, spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
        """Read raw rows from `folders`, with their commit `_version` and `_deleted` flag."""
        schema = (
            StructType.fromJson(self.schema)
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        return spark.read.schema(schema).parquet(
            *[f"{root}/{folder}" for folder in folders]
        )


class Warehouse:
    """The tables under `path` as of the latest commit. `path` defaults to scratch storage."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else create_scratch_path(spark, "warehouse")
        )
        self.version = self._last_version()
        self.tables: dict[str, StoredTable] = {}
        self.progress: dict[str, str | int] = {}
        if self.version:
            commit = json.loads(self._commit_file(self.version).read_text())
            self.tables = {
                name: StoredTable(**table) for name, table in commit["tables"].items()
            }
            self.progress = commit["progress"]

    def read(
        self, name: str, pick: RowFilter | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of a table. Later commits do not affect the DataFrame.

        `pick` filters the rows, for example with a join. It runs before merges are resolved, which
        avoids shuffling the rest of a large table. `near` holds integer keys or key ranges that
        cover all required rows. Tables are sorted by key, so most other data can be skipped.
        """
        if name not in self.tables:
            raise KeyError(f"{self.path} has no table {name}")
        return self.tables[name].rows(self.spark, self.path, pick, near)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction whose writes run concurrently and commit if the block succeeds."""
        with ThreadPoolExecutor() as pool:
            txn = Transaction(self, pool)
            yield txn
            txn.wait()
        if (txn.tables, txn.progress) == (self.tables, self.progress):
            return
        tables = {name: asdict(table) for name, table in txn.tables.items()}
        commit = json.dumps({"tables": tables, "progress": txn.progress})
        self._commit_file(self.version + 1).create_text(commit)
        self.version, self.tables, self.progress = (
            self.version + 1,
            txn.tables,
            txn.progress,
        )
        tables_to_compact = [
            name for name, table in self.tables.items() if table.is_crowded
        ]
        if tables_to_compact:
            with self.transaction() as txn:
                for name in tables_to_compact:
                    txn.fold(name)

    def compact(self) -> None:
        """Rewrite every table with pending merges, so readers do not have to resolve them."""
        with self.transaction() as txn:
            for name, table in self.tables.items():
                if table.merged:
                    txn.replace(name, self.read(name), table.key)

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_commits/{version:010d}.json")

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so none are listed."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._commit_file(n).exists()
        )


class Transaction:
    """Uncommitted changes to a warehouse. Each write starts immediately in a background thread."""

    def __init__(self, warehouse: Warehouse, pool: ThreadPoolExecutor) -> None:
        self.tables = dict(warehouse.tables)
        self.progress = dict(warehouse.progress)
        self._warehouse = warehouse
        self._pool = pool
        self._writes: list[tuple[str, Future]] = []

    def replace(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Overwrite the table with `rows`. Large tables are range-partitioned by `key`, if given."""
        partitioned_df = (
            rows.repartitionByRange(key) if key and not fits_broadcast(rows) else rows
        )
        folder = self._write(name, partitioned_df, key)
        self.tables[name] = StoredTable(rows.schema.jsonValue(), [folder], key=key)

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Append rows to the table, creating it if necessary."""
        table = self._table_for(name, rows, key)
        folder = self._write(name, self._stamped(rows), table.key)
        self.tables[name] = replace(table, appended=[*table.appended, folder])

    def merge(
        self, name: str, rows: DataFrame, key: str, delete: DataFrame | None = None
    ) -> None:
        """Upsert by `key`: delete stored rows matching `rows` or `delete`, then insert `rows`.

        Only the delta is written, regardless of table size. Keys must not be null, and a
        transaction may merge into each table only once.
        """
        if name not in self.tables:
            self.append(name, rows, key)
            return
        table = self._table_for(name, rows, key)
        if delete is not None:
            tombstones = delete.select(key, F.lit(True).alias("_deleted"))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        folder = self._write(name, self._stamped(rows), key)
        self.tables[name] = replace(table, merged=[*table.merged, folder])

    def fold(self, name: str) -> None:
        """Compact a table incrementally, at a cost proportional to the recently written data."""
        table = self.tables[name]
        spark = self._warehouse.spark
        root = self._warehouse.path

        def estimate_size(*folders: str) -> int:
            return estimate_size_bytes(table.scan(spark, root, list(folders)))

        def compact_folders(folders: list[str], max_folders: int) -> list[str]:
            """Combine recent folders, keeping older ones that exceed all newer ones in total size."""
            if len(folders) < max_folders:
                return folders
            start = 0
            while start < max_folders // 2 and estimate_size(
                folders[start]
            ) > estimate_size(*folders[start + 1 :]):
                start += 1
            df = table.scan(spark, root, folders[start:])
            df = df.repartitionByRange(table.key) if table.key else df.hint("rebalance")
            return [*folders[:start], self._write(name, df, table.key)]

        if table.merged and estimate_size(
            *table.merged
        ) >= REWRITE_THRESHOLD * estimate_size(*table.appended):
            self.replace(name, self.read(name), table.key)
        else:
            appended = compact_folders(table.appended, MAX_APPENDED_FOLDERS)
            merged = compact_folders(table.merged, MAX_PENDING_MERGES)
            self.tables[name] = replace(table, appended=appended, merged=merged)

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the table including this transaction's writes. See `Warehouse.read` for `near`."""
        self.wait(name)
        return self.tables[name].rows(
            self._warehouse.spark, self._warehouse.path, near=near
        )

    def before_and_after(
        self, name: str, before_df: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows that this transaction's merge removes from a table and those it inserts.

        Pass the removed rows as `before_df` if they are already available, to avoid a table scan.
        """
        self.wait(name)
        table = self.tables[name]
        committed_df = self._warehouse.read(name)
        if table.merged == self._warehouse.tables[name].merged:
            return committed_df.limit(0), committed_df.limit(0)
        changes_df = table.scan(
            self._warehouse.spark, self._warehouse.path, table.merged[-1:]
        )
        if before_df is None:
            keys = changes_df.select(table.key)
            before_df = self._warehouse.read(name, near=keys).join(
                keys, table.key, "left_semi"
            )
        return before_df, changes_df.filter(F.col("_deleted").isNull()).drop(
            "_version", "_deleted"
        )

    def discard(self) -> None:
        """Roll back all changes made so far, so that they are not committed."""
        self.tables = dict(self._warehouse.tables)
        self.progress = dict(self._warehouse.progress)

    def wait(self, name: str | None = None) -> None:
        """Wait for pending writes to one table, or to all tables, and re-raise any write error."""
        for table_name, future in self._writes:
            if name in (None, table_name):
                future.result()

    def _table_for(self, name: str, rows: DataFrame, key: str | None) -> StoredTable:
        table = self.tables.get(name) or StoredTable(rows.schema.jsonValue())
        if key and table.key not in (None, key):
            raise ValueError(f"table {name} is merged by {table.key}, not by {key}")
        stored_schema = StructType.fromJson(table.schema)
        if {
            column.name: column.dataType.simpleString() for column in stored_schema
        } != dict(rows.dtypes):
            raise ValueError(
                f"the columns {rows.dtypes} do not fit the stored table {name}"
            )
        return replace(table, key=key or table.key)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "_version", F.lit(self._warehouse.version + 1).cast("long")
        )

    def _write(self, name: str, rows: DataFrame, key: str | None) -> str:
        rows = rows.sortWithinPartitions(key) if key else rows
        folder = f"{name}/{self._warehouse.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        write = inheritable_thread_target(rows.sparkSession)(rows.write.parquet)
        self._writes.append(
            (name, self._pool.submit(write, f"{self._warehouse.path}/{folder}"))
        )
        return folder


def publish(rows: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Overwrite a table in `output_dir` and return the committed table."""
    warehouse = Warehouse(rows.sparkSession, output_dir)
    with warehouse.transaction() as txn:
        txn.replace(name, rows)
    return warehouse.read(name)
