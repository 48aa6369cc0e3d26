"""A Parquet table supporting append, upsert and overwrite on any file system."""

from collections.abc import Callable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostersift.operators.keyed import last_per_key
from rostersift.sources import buckets, filesystem, lookups, versions
from rostersift.sources.filesystem import TemporaryDirectory

COMPACTION_RATIO = 0.1
# Writes up to this size are committed without repartitioning.
SMALL_WRITE_BYTES = 4 * 2**20

_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": lookups.PAGE_ROWS,
    "parquet.block.size": 8 * 2**20,
}

# Takes a scan of one or more versions and its bucket count, and returns the filtered rows.
ScanFilter = Callable[[DataFrame, int], DataFrame]


class StoredTable:
    """A versioned folder of Parquet files. A table that was never written reads as empty.

    With a ``key``, each row replaces the previous row with the same key, so ``add`` is an
    idempotent upsert that writes only the changed rows. Files are sorted by key so that lookups
    can skip pages using Parquet statistics. Large tables are also bucketed by key, so even a batch
    with very many keys is merged without shuffling the stored rows.

    When the number of live versions exceeds ``compact_after``, the newest are compacted into one.
    An older version is rewritten only once later ones reach a significant fraction of its size.

    Nulls in the ``stamp`` column are filled with the write's version number. Columns outside the
    schema are per-write metadata, such as what the write changed. They are stored in that write's
    files and returned to the caller, but are not part of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        compact_after: int = 32,
        stamp: str | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.compact_after = compact_after
        self.stamp = stamp

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(map(versions.number_of, self._live()), default=0)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        return self._resolve(self._live())

    def matching(
        self, df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``df`` on the full key or the key prefix ``columns``.

        Each key reads about one page per version. A key prefix reads one page per bucket.
        """
        return self._look_up(df, list(columns or self.key), exactly=True)

    def near(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Return a superset of the ``matching`` rows, for callers that join on the key anyway."""
        return self._look_up(df, list(columns or self.key), exactly=False)

    def add(self, df: DataFrame) -> DataFrame:
        """Append or upsert ``df``, which must be unique by key, and return the written rows.

        An empty input creates the table if it does not exist, and is otherwise a no-op.
        """
        written_df = self._store(df, versions.INCREMENT, unless_empty=self.exists())
        if len(live_paths := self._live()) > self.compact_after:
            sizes = [filesystem.size(self.spark, path) for path in live_paths]
            start = 0
            while (
                start < len(live_paths) - 2
                and sum(sizes[start + 1 :]) < COMPACTION_RATIO * sizes[start]
            ):
                start += 1
            self._fold(
                live_paths[start:],
                (
                    versions.make_compacted_kind(live_paths[start])
                    if start
                    else versions.FULL
                ),
            )
        return written_df

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._store(df, versions.FULL, unless_empty=False)

    def compact(self) -> None:
        """Rewrite the table as a single version, dropping superseded rows."""
        self._fold(self._live(), versions.FULL)

    def _live(self) -> list[str]:
        return versions.list_live_versions(self.spark, self.folder)

    def _look_up(self, df: DataFrame, columns: list[str], exactly: bool) -> DataFrame:
        cast_columns = (
            F.col(name).cast(self.schema[name].dataType) for name in columns
        )
        keys_df = df.select(*cast_columns)
        is_full_key = columns == self.key

        def filter_by_keys(scan_df: DataFrame, bucket_count: int) -> DataFrame:
            if bucket_count and is_full_key:
                bucketed_keys_df = keys_df.select(
                    buckets.compute_bucket_id(self.key, bucket_count), "*"
                )
                partitioned_keys_df = keys_df.distinct().repartition(
                    bucket_count, *self.key
                )
                return lookups.near(scan_df, bucketed_keys_df).join(
                    partitioned_keys_df, self.key, "left_semi"
                )
            return (
                lookups.matching(scan_df, keys_df)
                if exactly
                else lookups.near(scan_df, keys_df)
            )

        return self._resolve(self._live(), filter_by_keys)

    def _resolve(
        self, paths: list[str], scan_filter: ScanFilter = lambda df, _: df
    ) -> DataFrame:
        if not paths:
            return self._empty(self.schema)
        if not self.key:
            return scan_filter(self._scan(self.schema, *paths), 0)
        base_path, *increment_paths = paths
        if bucket_count := versions.parse_bucket_count(base_path):
            base_df = buckets.read_buckets(
                self.spark, base_path, self.schema, self.key, bucket_count
            )
        else:
            base_df = self._scan(self.schema, base_path)
        base_df = scan_filter(base_df, bucket_count).drop(buckets.BUCKET_COLUMN)
        if not increment_paths:
            return base_df
        version = F.substring_index("_metadata.file_path", "/", -2).alias("_version")
        updates_df = scan_filter(
            self._scan(self.schema, *increment_paths).select("*", version), 0
        )
        unchanged_df = base_df.join(updates_df, self.key, "left_anti")
        if len(increment_paths) > 1:
            updates_df = last_per_key(updates_df, self.key, "_version")
        return unchanged_df.unionByName(updates_df.drop("_version"))

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(filesystem.literal, paths))

    def _empty(self, schema: StructType) -> DataFrame:
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
        return self.spark.createDataFrame([], schema).limit(0)

    def _store(self, df: DataFrame, kind: str, unless_empty: bool) -> DataFrame:
        """Stage ``df`` once, then commit it in a file layout chosen from the staged size."""
        expected_dtypes = {
            (field.name, field.dataType.simpleString()) for field in self.schema
        }
        if missing := expected_dtypes - set(df.dtypes):
            raise ValueError(
                f"Rows for {self.folder} lack the columns {sorted(missing)}"
            )
        if self.stamp:
            next_version = versions.get_next_version_number(self.spark, self.folder)
            df = df.withColumn(self.stamp, F.coalesce(self.stamp, F.lit(next_version)))
        with closing(TemporaryDirectory(self.spark, self.folder)) as staging_dir:
            self._write(df, staged_path := f"{staging_dir.path}/rows")
            staged_df = self._scan(df.schema, staged_path)
            if unless_empty and staged_df.isEmpty():
                return self._empty(df.schema)
            if (
                self.key
                and (size_bytes := filesystem.size(self.spark, staged_path))
                > SMALL_WRITE_BYTES
            ):
                path = self._lay_out(
                    staged_df, size_bytes, kind if self.exists() else versions.FULL
                )
            else:
                with versions.new_version(self.spark, self.folder, kind) as path:
                    filesystem.rename(self.spark, staged_path, path)
        return self._scan(df.schema, path)

    def _fold(self, paths: list[str], kind: str) -> None:
        size_bytes = sum(filesystem.size(self.spark, path) for path in paths)
        self._lay_out(self._resolve(paths), size_bytes, kind)

    def _lay_out(self, df: DataFrame, size_bytes: int, kind: str) -> str:
        """Commit a version as evenly sized files, partitioned so that each key maps to one file."""
        if (
            self.key
            and kind == versions.FULL
            and (bucket_count := buckets.compute_bucket_count(self.spark, size_bytes))
        ):
            with versions.new_version(
                self.spark, self.folder, versions.make_bucketed_kind(bucket_count)
            ) as path:
                buckets.write_buckets(
                    df, path, self.key, bucket_count, _SMALL_PAGE_OPTIONS
                )
        else:
            balanced_df = (
                df.repartitionByRange(*self.key) if self.key else df.hint("rebalance")
            )
            with versions.new_version(self.spark, self.folder, kind) as path:
                self._write(balanced_df, path)
        return path

    def _write(self, df: DataFrame, path: str) -> None:
        if self.key:
            df.sortWithinPartitions(self.key).write.options(
                **_SMALL_PAGE_OPTIONS
            ).parquet(path)
        else:
            df.write.parquet(path)
