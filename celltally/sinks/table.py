"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.core import storage
from celltally.core.frames import aggregate_by
from celltally.core.receipts import Run
from celltally.core.scratch import checkpoint, collect_aggregates
from celltally.functions.text import literal

VERSIONS_FOLDER = "_versions"
REJECTED_TABLE = "rejected"
DEFAULT_BUCKETS = 256

# Number of deltas at one level that are compacted into a single delta at the next level.
DELTAS_PER_LEVEL = 8


@dataclass(frozen=True)
class MergeSpec:
    """Specifies how to merge rows with equal `keys`, using commutative and associative SQL `aggregates`.

    Merged rows are filtered by the SQL predicate `keep`, which may only drop rows that are equivalent to no row.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str]
    keep: str = "true"

    def __call__(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` by `keys` and apply the `keep` filter."""
        return aggregate_by(df, self.keys, **self.aggregates).filter(self.keep)


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of the Parquet folders that make up a table.

    Attributes:
        sorted_by: The column used for Spark's native bucketing and sorting of the files, if any.
        fold: For a table stored as deltas, the fields of the `MergeSpec` applied on read.
        levels: For a table stored as deltas, the compaction level of each of the `folders`.
    """

    number: int = 0
    label: str | None = None
    schema: str | None = None
    buckets: int | None = None
    folders: dict[str, str] = field(default_factory=dict)
    sorted_by: str | None = None
    fold: dict | None = None
    levels: dict[str, int] = field(default_factory=dict)


def _bucket(keys: Sequence[str], buckets: int) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {buckets})"


def _get_affected_buckets(df: DataFrame, keys: Sequence[str], buckets: int) -> set[str]:
    return {
        f"bucket={bucket_id}"
        for bucket_id in collect_aggregates(
            df, found=f"collect_set({_bucket(keys, buckets)})"
        )["found"]
    }


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since bucketing requires the catalog. Dropping the table keeps its files."""
    name = f"celltally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class StoredTable:
    """A single-writer table whose readers see either the old or the new snapshot.

    Each commit writes data to a new folder, then writes a small manifest listing the current
    folders. A commit may have a label, such as a streaming batch id; repeating the last
    label is a no-op, which makes replays idempotent. Nothing is ever deleted.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ):
        """`buckets` applies when `merge` first writes the table; later writes use the stored bucket count."""
        self.spark = spark
        self.location = storage.to_uri(location)
        self.buckets = buckets

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if nothing has been written."""
        manifests = storage.list_file_sizes(
            storage.join(self.location, VERSIONS_FOLDER)
        )
        if not manifests:
            return TableVersion()
        return TableVersion(
            **json.loads(
                storage.read_text(
                    storage.join(self.location, VERSIONS_FOLDER, max(manifests))
                )
            )
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def has_applied(self, label: str | None) -> bool:
        """Return whether `label` matches the latest commit or rows that are still in the table."""
        version = self.version()
        return label is not None and (
            label == version.label or label in version.folders
        )

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, or only the rows appended under `labels`. Later commits do not affect the result."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        if version.sorted_by:
            return self._scan_sorted(version)
        folders = (
            version.folders.values()
            if labels is None
            else [version.folders[label] for label in labels]
        )
        df = self._scan(folders, version.schema)
        return MergeSpec(**version.fold)(df) if version.fold else df

    def with_rows(
        self, df: DataFrame, labels: Iterable[str] | None = None
    ) -> DataFrame:
        """Union `df` with the table's rows, if any, optionally limited to those appended under `labels`."""
        version = self.version()
        folders = (
            version.folders.values()
            if labels is None
            else [version.folders[label] for label in labels]
        )
        return df.unionByName(self._scan(folders, version.schema)) if folders else df

    def related(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the rows or deltas in the buckets that the materialized `df` hashes to, pruning all other buckets."""
        version = self.version()
        affected_buckets = (
            _get_affected_buckets(df, keys, version.buckets)
            if version.folders
            else set()
        )
        folders = [
            folder
            for folder in version.folders.values()
            if storage.base_name(folder) in affected_buckets
        ]
        return self._scan(folders, df.schema.toNullable().toDDL())

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table's contents with `df`."""
        if not self.has_applied(label):
            self._add(df, label, kept={})

    def replace_sorted(
        self, df: DataFrame, key: str, buckets: int, label: str | None = None
    ) -> None:
        """Like `replace`, but write one sorted file per hash bucket of `key`, so joins on it shuffle only the other side."""
        if self.has_applied(label):
            return
        previous = self.version()
        schema = df.schema.toNullable().toDDL()
        folder = self._new_folder(previous)
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        with _temp_table_name(self.spark) as name:
            writer.saveAsTable(
                name, "parquet", path=storage.join(self.location, folder)
            )
        self._commit(
            TableVersion(
                previous.number + 1,
                label,
                schema,
                buckets,
                {label or folder: folder},
                sorted_by=key,
            )
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` to the table."""
        if not self.has_applied(label):
            self._add(df, label, kept=self.version().folders)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Merge `df` into the table, rewriting only the affected hash buckets of `keys`.

        `combine` receives the union of the existing and new rows and returns the rows to store. It must
        treat rows with different `keys` independently, and `keys` must be the same in every merge.
        """
        if self.has_applied(label):
            return
        previous = self.version()
        schema = df.schema.toNullable().toDDL()
        df = checkpoint(df)
        buckets = previous.buckets or self.buckets
        affected_buckets = _get_affected_buckets(df, keys, buckets)
        existing_df = self._scan(
            [
                folder
                for name, folder in previous.folders.items()
                if name in affected_buckets
            ],
            schema,
        )
        written_paths = self._write_buckets(
            combine(existing_df.unionByName(df)).select(*df.columns), keys, previous
        )
        unchanged_folders = {
            name: path
            for name, path in previous.folders.items()
            if name not in affected_buckets
        }
        folders = unchanged_folders | {
            storage.base_name(path): path for path in written_paths
        }
        self._commit(TableVersion(previous.number + 1, label, schema, buckets, folders))

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        fold: MergeSpec,
        label: str | None = None,
    ) -> None:
        """Append the materialized `df` as a delta in each affected hash bucket of `keys`; deltas are merged on read.

        When a bucket reaches `DELTAS_PER_LEVEL` deltas at one level, they are compacted into one at the next level.
        Write amplification and the number of deltas per bucket therefore grow logarithmically with the commit count.
        `keys` must be determined by the keys of `fold`, and both must be the same in every call.
        """
        if self.has_applied(label):
            return
        previous = self.version()
        schema = df.schema.toNullable().toDDL()
        buckets = previous.buckets or self.buckets
        deltas = defaultdict(list)
        for path, level in previous.levels.items():
            deltas[storage.base_name(path), level].append(path)
        paths_to_compact = []
        new_levels = dict.fromkeys(_get_affected_buckets(df, keys, buckets), 0)
        for bucket in new_levels:
            while len(deltas[bucket, new_levels[bucket]]) + 1 >= DELTAS_PER_LEVEL:
                paths_to_compact += deltas.pop((bucket, new_levels[bucket]))
                new_levels[bucket] += 1

        written_paths = self._write_buckets(
            (
                fold(self._scan(paths_to_compact, schema).union(df))
                if paths_to_compact
                else df
            ),
            keys,
            previous,
        )
        levels = {path: level for (_, level), paths in deltas.items() for path in paths}
        levels |= {path: new_levels[storage.base_name(path)] for path in written_paths}
        folders = {path: path for path in levels}
        self._commit(
            TableVersion(
                previous.number + 1,
                label,
                schema,
                buckets,
                folders,
                fold=asdict(fold),
                levels=levels,
            )
        )

    def unused_folders(self) -> list[str]:
        """List folders left by earlier versions and aborted writes, which the table's owner may delete."""
        active_folders = {
            folder.split("/")[0] for folder in self.version().folders.values()
        }
        return [
            storage.join(self.location, name)
            for name in storage.list_subfolders(self.location)
            if name not in active_folders
        ]

    def _add(self, df: DataFrame, label: str | None, kept: dict[str, str]) -> None:
        previous = self.version()
        folder = self._new_folder(previous)
        df.write.parquet(storage.join(self.location, folder))
        self._commit(
            TableVersion(
                previous.number + 1,
                label,
                df.schema.toNullable().toDDL(),
                None,
                kept | {label or folder: folder},
            )
        )

    def _write_buckets(
        self, df: DataFrame, keys: Sequence[str], previous: TableVersion
    ) -> list[str]:
        folder = self._new_folder(previous)
        bucketed_df = df.withColumn(
            "bucket", F.expr(_bucket(keys, previous.buckets or self.buckets))
        )
        bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            storage.join(self.location, folder)
        )
        return [
            f"{folder}/{name}"
            for name in storage.list_subfolders(storage.join(self.location, folder))
        ]

    def _scan_sorted(self, version: TableVersion) -> DataFrame:
        (folder,), key = version.folders.values(), version.sorted_by
        with _temp_table_name(self.spark) as name:
            self.spark.sql(f"""CREATE TABLE {name} ({version.schema}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version.buckets} BUCKETS
                LOCATION {literal(storage.join(self.location, folder))}""")
            return self.spark.table(name)

    def _scan(self, folders: Iterable[str], schema: str) -> DataFrame:
        paths = [storage.join(self.location, folder) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit(self, version: TableVersion) -> None:
        manifest_path = storage.join(
            self.location, VERSIONS_FOLDER, f"{version.number:012d}.json"
        )
        storage.write_text(manifest_path, json.dumps(asdict(version), indent=2))

    @staticmethod
    def _new_folder(previous: TableVersion) -> str:
        return f"v{previous.number + 1:06d}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, run: Run, name: str) -> DataFrame:
    """Write `df` as the table `name` in the run's folder, once per run, and return the stored rows."""
    table = StoredTable(df.sparkSession, storage.join(run.folder, name))
    table.replace(df, label=run.run_id)
    return table.read()
