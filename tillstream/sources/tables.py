"""Idempotent Parquet sinks: a failed write can be retried without data loss or duplicates.

Each table supports one writer at a time. Data is stored as standard partitioned Parquet.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce, wraps
from itertools import groupby
from operator import and_, or_
from urllib.parse import quote, unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when
from pyspark.sql.types import StructType

from tillstream.functions.dates import DayRange
from tillstream.operators.ranking import last_per_key
from tillstream.operators.shape import empty_frame
from tillstream.schemas import BOOLEAN, INT, LONG, STRING, build_schema, select_fields
from tillstream.sources.folders import StagingDirectory, HadoopDirectory
from tillstream.sources.settings import WriteOnceSettings
from tillstream.sources.workspace import cached

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Constant partition column for keyed tables that have no partition column of their own.
_DEFAULT_PARTITION_COLUMN = "part"
# Empty marker file in each partition that contains revisions.
_REVISED = "_REVISED"

# Compact a partition once it exceeds the file count expected for its size by more than this.
_SPARE_FILES = 50
_FULL_FILE_BYTES = 16 * 2**20

_MAX_READ_RETRIES = 3


def sorts_before(*columns: str) -> Column:
    """Build a ``replace_if`` condition: the new row sorts before the stored row on ``columns``."""
    return _aliased_struct("new", columns) < _aliased_struct("old", columns)


def sorts_after(*columns: str) -> Column:
    """Build a ``replace_if`` condition: the new row sorts after the stored row on ``columns``."""
    return _aliased_struct("new", columns) > _aliased_struct("old", columns)


def reread_if_replaced[**P, R](answer: Callable[P, R]) -> Callable[P, R]:
    """Retry a function that reads a keyed table if a concurrent write replaces one of its files."""

    @wraps(answer)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        for _ in range(_MAX_READ_RETRIES):
            try:
                return answer(*args, **kwargs)
            except (Py4JJavaError, PySparkException) as error:
                if not any(
                    code in str(error) for code in ("FILE_NOT_EXIST", "PATH_NOT_FOUND")
                ):
                    raise
        return answer(*args, **kwargs)

    return wrapper


def _aliased_struct(alias: str, columns: Iterable[str]) -> Column:
    return struct(*(f"{alias}.{name}" for name in columns))


def _null_safe_equal(columns: Iterable[str]) -> Column:
    return reduce(
        and_, (col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in columns)
    )


class _ParquetTable:
    """A Parquet table. In method names, a "division" is a value of the first partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = HadoopDirectory(spark, str(path))
        self._partition_by = list(partition_by)
        self._gather_by = list(partition_by)
        self._file_schema = schema

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, listing and scanning only ``partitions`` if given.

        A missing table or partition is treated as empty.
        """
        return self._scan(partitions).select(*self.schema.names)

    def read_field(
        self, field: str, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read the first partition column and ``field`` cast to string, keeping duplicates."""
        partition_col = self._partition_by[0]
        return self._scan(partitions).select(
            partition_col, col(field).cast("string").alias("value")
        )

    def divisions(self) -> list[str | None]:
        """List the top-level partition values that have a directory."""
        return list(self._division_folders())

    def divisions_of(self, rows: DataFrame) -> list[object]:
        """Collect the distinct top-level partition values in ``rows``, only one per directory."""
        return [
            row[0] for row in rows.select(self._partition_by[0]).distinct().collect()
        ]

    def _division_folders(
        self,
        partitions: Iterable[object] | None = None,
        root: HadoopDirectory | None = None,
    ) -> dict[str | None, HadoopDirectory]:
        root = root or self.folder
        prefix = f"{self._partition_by[0]}="
        selected = (
            None
            if partitions is None
            else {None if p is None else str(p) for p in partitions}
        )
        directories = {}
        for name in root.names(prefix):
            value = unquote(name.removeprefix(prefix))
            partition = None if value == _NULL_PARTITION else value
            if selected is None or partition in selected:
                directories[partition] = root / name
        return directories

    def _scan(self, partitions: Iterable[object] | None) -> DataFrame:
        if partitions is not None:
            return self._read_folders(self._division_folders(partitions).values())
        if not self.folder.exists():
            return empty_frame(self.spark, self._file_schema)
        return self.spark.read.schema(self._file_schema).parquet(self.folder.path)

    def _read_folders(self, directories: Iterable[HadoopDirectory]) -> DataFrame:
        paths = sorted(directory.path for directory in directories)
        scans = [
            self.spark.read.schema(self._file_schema)
            .option("basePath", root)
            .parquet(*subdirs)
            for root, subdirs in groupby(paths, lambda path: path.rpartition("/")[0])
        ]
        return reduce(
            DataFrame.union, scans or [empty_frame(self.spark, self._file_schema)]
        )

    def _columns(self) -> list[Column]:
        return [col(field.name).cast(field.dataType) for field in self.schema]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Build a writer. Rebalancing gives small partitions one file and splits skewed ones."""
        if self._gather_by:
            rows = rows.hint("rebalance", *self._gather_by)
        return rows.write.partitionBy(*self._partition_by)


class AppendOnlyTable(_ParquetTable):
    """An append-only table that downstream jobs can read as a stream.

    ``spread_by`` lists extra rebalance columns that spread a partition's writes across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        divide_by: Sequence[str] = (),
        spread_by: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema, divide_by)
        self._gather_by += [name for name in spread_by if name not in divide_by]

    def append(self, rows: DataFrame, write_id: str) -> None:
        """Append ``rows`` idempotently: retrying the same ``write_id`` adds no duplicates.

        Rows are written to a staging directory, then each partition is renamed into place unless
        an earlier attempt already published it.
        """
        staging_dir = StagingDirectory(self.folder / "_drafts")
        self._writer(rows.select(*self._columns())).parquet(staging_dir.path)
        moves = [(staging_dir, self.folder)]
        for name in self._partition_by:
            moves = [
                (source / child, target / child)
                for source, target in moves
                for child in source.names(f"{name}=")
            ]
        for source, target in moves:
            final_dir = target / f"write={write_id}"
            if not final_dir.exists():
                source.rename_to(final_dir)
        staging_dir.discard()

    def stream(self, partition: str | None = None, **options: str) -> DataFrame:
        """Stream all past and future writes to the table, or to one top-level partition."""
        directory = self.folder
        partition_cols = self._partition_by
        literals = {}
        if partition is not None:
            name, *partition_cols = self._partition_by
            directory = directory / f"{name}={quote(partition, safe='')}"
            literals = {name: lit(partition)}
        directory.create()
        # Partition columns go last, so the schema is the same before and after the first write.
        data_cols = [
            name for name in self.schema.names if name not in self._partition_by
        ]
        schema = build_schema(
            select_fields(self.schema, *data_cols, *partition_cols), write=STRING
        )
        rows = (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(directory.path)
        )
        return rows.withColumns(literals).select(*self.schema.names)


class KeyedTable(_ParquetTable):
    """A merge-on-read table with one row per ``key``, optionally partitioned by a key column.

    Only changed rows are written. Inserts, updates and deletes are all appended: updates and
    deletes get a higher ``_revision``, and deletes set the ``_removes`` tombstone flag. In
    partitions with revisions, reads select the highest revision per key. A partition that
    accumulates many small files is compacted back to one unversioned row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        divide_by: str | None = None,
    ) -> None:
        if divide_by is not None and divide_by not in key:
            raise ValueError(
                f"{divide_by} must be part of the key, or a row could change division"
            )
        super().__init__(spark, path, schema, [divide_by or _DEFAULT_PARTITION_COLUMN])
        self.settings = WriteOnceSettings(spark, path)
        self.key = list(key)
        self._is_divided = divide_by is not None
        if not self._is_divided:
            # All rows go to the same partition directory, so skip the rebalance shuffle.
            self._gather_by = []
            schema = build_schema(schema, **{_DEFAULT_PARTITION_COLUMN: INT})
        self._file_schema = build_schema(schema, _revision=LONG, _removes=BOOLEAN)
        self._rewrites = self.folder / "_rewrites"

    def read_files(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the raw rows in ``partitions``, including superseded versions and tombstones."""
        return self._read_folders(self._readable(partitions))

    def revised_divisions(self) -> list[str | None]:
        """List the partitions that contain uncompacted updates or deletes."""
        return [
            p
            for p, directory in self._division_folders().items()
            if (directory / _REVISED).exists()
        ]

    def load_once(self, rows: DataFrame) -> None:
        """Run the initial load only once, so that a rerun does not restore deleted rows."""
        load_marker = self.folder / "_LOADED"
        if not load_marker.exists():
            self.insert_new(rows)
            load_marker.touch()

    @contextmanager
    def unseen(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Cache and yield the rows whose key is not in the table. ``rows`` must have unique keys.

        Use this method, ``insert`` and ``insert_new`` only on tables without deletes.
        """
        self.recover()
        with cached(rows):
            if not self.divisions():
                yield rows
                return
            affected_partitions = self.divisions_of(self._placed(rows))
            self.compact(affected_partitions)
            existing = self._sharing_a_key(self.read_files(affected_partitions), rows)
            with cached(
                rows.alias("new").join(
                    existing.alias("old"), _null_safe_equal(self.key), "anti"
                )
            ) as new_rows:
                yield new_rows

    def insert(self, rows: DataFrame) -> None:
        """Insert rows without checking for duplicates. The caller must ensure the keys are new."""
        self._append(self._placed(rows.select(*self._columns())))

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose key is not in the table, leaving existing rows unchanged."""
        self.recover()
        with self.unseen(rows) if self.divisions() else nullcontext(rows) as new_rows:
            self.insert(new_rows)

    def upsert(
        self,
        rows: DataFrame,
        replace_if: Column | None = None,
        delete_if: Column | None = None,
        announce: Callable[[DataFrame], None] = lambda _: None,
    ) -> None:
        """Upsert ``rows``, which must have unique keys, into the table.

        A row fully replaces the stored row with the same key if ``replace_if``, a condition on the
        ``new`` and ``old`` aliases, is true. If it also matches ``delete_if``, the stored row is
        deleted instead. Before any write, ``announce`` is called with the rows whose key is new.
        """
        self.recover()
        is_delete = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        changes = self._placed(
            rows.select(*self._columns(), is_delete.alias("_removes"))
        )
        if not self.divisions():
            announce(inserts := changes.filter("NOT _removes").drop("_removes"))
            self._append(inserts)
            return
        if replace_if is None:
            replace_if = col("new._removes") | ~_null_safe_equal(self.schema.names)
        with cached(changes):
            if not (affected_partitions := self.divisions_of(changes)):
                announce(changes)
                return
            with cached(
                self._effective(changes, affected_partitions, replace_if)
            ) as delta:
                by_partition = delta.groupBy(self._partition_by[0])
                revision_counts = dict(by_partition.agg(count("_revision")).collect())
                announce(delta.filter("NOT _held"))
                for directory in self._division_folders(
                    filter(revision_counts.get, revision_counts)
                ).values():
                    (directory / _REVISED).touch()
                if revision_counts:
                    self._append(delta.drop("_held"))
        self.compact(revision_counts)

    def overwrite(self, rows: DataFrame, days: DayRange | None = None) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others within ``days``."""
        self.recover()
        if partitions := self.divisions():
            self._replace(
                rows, [day for day in partitions if days is not None and day in days]
            )
        else:
            self.insert(rows)

    def rewrite(
        self,
        partitions: Sequence[object],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite ``partitions`` with the result of applying ``transform`` to their current rows."""
        self.recover()
        if partitions:
            self._replace(transform(self.read(partitions)), partitions)

    def compact(self, partitions: Iterable[object]) -> None:
        """Compact any of ``partitions`` that have too many files for their size."""
        fragmented = []
        for partition, directory in self._division_folders(partitions).items():
            file_count, size_bytes = directory.usage()
            if file_count > _SPARE_FILES + size_bytes // _FULL_FILE_BYTES:
                fragmented.append(partition)
        self.rewrite(fragmented)

    def recover(self) -> None:
        """Complete any rewrite that an earlier run fully staged but did not commit."""
        for staging_dir in self._unfinished():
            self._publish(staging_dir)

    def _unfinished(self) -> list[HadoopDirectory]:
        staging_dirs = (self._rewrites / name for name in self._rewrites.names())
        return [
            d
            for d in staging_dirs
            if (d / "_STAGED").exists() and not (d / "_APPLIED").exists()
        ]

    def _readable(self, partitions: Iterable[object] | None) -> list[HadoopDirectory]:
        """Return one directory per partition, using the staged copy during a rewrite.
        If that copy is already deleted, the second listing finds the committed partition.
        """
        partitions = None if partitions is None else list(partitions)
        directories = self._division_folders(partitions)
        if self._rewrites.exists():
            staged = [self._division_folders(partitions, d) for d in self._unfinished()]
            directories = reduce(
                or_, [directories, self._division_folders(partitions), *staged]
            )
        return list(directories.values())

    def _scan(self, partitions: Iterable[object] | None) -> DataFrame:
        unrevised_dirs, revised_dirs = [], []
        for directory in self._readable(partitions):
            (
                revised_dirs if (directory / _REVISED).exists() else unrevised_dirs
            ).append(directory)
        rows = self._read_folders(unrevised_dirs).filter(col("_revision").isNull())
        if not revised_dirs:
            return rows
        latest = last_per_key(self._read_folders(revised_dirs), self.key, ["_revision"])
        return rows.unionByName(latest.filter(~col("_removes").eqNullSafe(True)))

    def _placed(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._is_divided
            else rows.withColumn(_DEFAULT_PARTITION_COLUMN, lit(0))
        )

    def _sharing_a_key(self, existing: DataFrame, rows: DataFrame) -> DataFrame:
        """Semi join on the key, so Spark can broadcast a small batch and not shuffle the table."""
        return existing.alias("old").join(
            rows.alias("new"), _null_safe_equal(self.key), "left_semi"
        )

    def _effective(
        self, changes: DataFrame, affected_partitions: list[object], replace_if: Column
    ) -> DataFrame:
        """Drop no-op changes and tag the rest with their revision and whether their key exists."""
        versions = self._sharing_a_key(self.read_files(affected_partitions), changes)
        latest = last_per_key(versions, self.key, ["_revision"]).fillna(
            {"_removes": False}
        )
        key_exists = col("old._removes").eqNullSafe(False)
        has_history = isnotnull("old._removes")
        revision = when(has_history, coalesce("old._revision", lit(0)) + 1)
        return (
            changes.alias("new")
            .join(latest.alias("old"), _null_safe_equal(self.key), "left")
            .filter(when(key_exists, replace_if).otherwise(~col("new._removes")))
            .select("new.*", revision.alias("_revision"), key_exists.alias("_held"))
        )

    def _append(self, rows: DataFrame) -> None:
        # A unique attempt ID stops the committer from picking up files left by a crashed job.
        attempt_id = str(uuid4().int % 2**31)
        writer = self._writer(rows).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(self.folder.path)

    def _replace(self, rows: DataFrame, partitions_to_clear: Sequence[object]) -> None:
        """Replace partitions, staging them first so a crash never loses the only copy of a row."""
        staging_dir = StagingDirectory(self._rewrites)
        self._writer(self._placed(rows.select(*self._columns()))).parquet(
            staging_dir.path
        )
        for directory in self._division_folders(partitions_to_clear).values():
            (staging_dir / directory.name).create()
        (staging_dir / "_STAGED").touch()
        self._publish(staging_dir)
        staging_dir.discard()

    def _publish(self, staging_dir: HadoopDirectory) -> None:
        """Copy a staged rewrite into the table. Safe to retry until it is marked ``_APPLIED``."""
        directories = self._division_folders(root=staging_dir).values()
        rows = self._read_folders(directories).drop("_revision", "_removes")
        self._overwrite(rows)
        for directory in directories:
            # Dynamic partition overwrite skips partitions with no rows, so clear those separately.
            if not directory.names():
                empty_df = rows.drop(*self._partition_by).limit(0)
                empty_df.write.mode("overwrite").parquet(
                    (self.folder / directory.name).path
                )
        (staging_dir / "_APPLIED").touch()

    def _overwrite(self, rows: DataFrame) -> None:
        writer = rows.write.partitionBy(*self._partition_by).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.folder.path)
