"""Stored tables: Parquet folders partitioned by date, with keyed upserts.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions a batch
touches: it reads those partitions, merges them with the batch by key, and
overwrites them with dynamic partition overwrite; other partitions stay as
they are.  Rollups are bounded by symbols × buckets, not by trades, so a
touched partition stays small however large the feed grows.

Quotes grow with the trades, so their batches are only appended and never
rewrite history.  Readers take each side's highest price per key, which a batch
appended twice does not change; ``compact`` writes such a table anew.

A batch of rollups is committed in two steps so that a crash at any point can be
replayed with the same batch id:

1. the merged partitions are written to ``<table>/_staging/<batch_id>``,
   which Spark marks complete with ``_SUCCESS``;
2. the live partitions are overwritten from that staged copy.

On a replay, a complete staged copy is reused instead of being merged again
from live partitions that step 2 may have left half-written.  Readers ignore
folders whose names start with ``_``.  The table allows one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream import schemas
from tickstream.functions.joins import BROADCAST_ROW_LIMIT
from tickstream.functions.time import utc_date
from tickstream.operators.quotes import highest_prices

Merge = Callable[[DataFrame, DataFrame], DataFrame]
Collapse = Callable[[DataFrame], DataFrame]

STAGING = "_staging"

# Files are sorted by symbol, so a scan for one symbol skips all row groups and pages that
# end before it or begin after it, and the Bloom filter those that lie around it.
SYMBOL_SCANS = {"parquet.bloom.filter.enabled#symbol": "true", "parquet.block.size": str(16 << 20)}


def merge_by_key(keys: list[str]) -> Merge:
    """Rows of the batch replace stored rows with the same key; other stored rows stay."""

    def merge(stored: DataFrame, updates: DataFrame) -> DataFrame:
        kept = stored.join(updates.select(*keys), keys, "left_anti")
        return kept.unionByName(updates.select(*stored.columns))

    return merge


class TableSpec:
    """Name, columns, key, time column, partition columns and merge rule of a stored table.

    A table has either ``merge``, which puts a batch into the stored rows, or
    ``collapse``, which gives readers one row per key of appended batches.
    """

    def __init__(
        self, name: str, columns: list[str], key: list[str], time_col: str, partitions: list[str],
        merge: Merge | None = None, collapse: Collapse | None = None,
    ):
        self.name = name
        self.columns = columns
        self.key = key
        self.time_col = time_col
        self.partitions = partitions
        self.merge = merge
        self.collapse = collapse

    def clustered(self, df: DataFrame) -> DataFrame:
        """Groups rows by partition folder for writing, with sizes balanced by AQE.

        The rebalance hint keeps a folder's rows together, so each folder gets
        few files, while AQE splits a folder that is too large for one task and
        merges small ones; a hot hour of quotes does not land in one task.
        """
        return self.sorted(df.hint("rebalance", *self.partitions))

    def sorted(self, df: DataFrame) -> DataFrame:
        """Orders each task's rows by partition folder, then symbol and time."""
        return df.sortWithinPartitions(*self.partitions, "symbol", self.time_col)

    @property
    def stored_schema(self) -> T.StructType:
        """The table's columns followed by its partition columns, as read back."""
        base = schemas.QUOTE if self.time_col == "time" else schemas.ROLLUP
        parts = {schemas.DATE_PARTITION: T.DateType(), "event_hour": T.IntegerType()}
        return T.StructType(base.fields + [T.StructField(p, parts[p]) for p in self.partitions])

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Adds the partition columns derived from the time column."""
        out = df.withColumn(schemas.DATE_PARTITION, utc_date(F.col(self.time_col)))
        if "event_hour" in self.partitions:
            out = out.withColumn("event_hour", F.hour(F.col(self.time_col)))
        return out


ROLLUP_COLUMNS = schemas.ROLLUP.fieldNames()
QUOTE_COLUMNS = schemas.QUOTE.fieldNames()

# Minute rollups and quotes are partitioned by hour as well as date, so a
# micro-batch rewrites the hours it touched rather than whole days.
MINUTE_SPEC = TableSpec(
    schemas.MINUTE_TABLE, ROLLUP_COLUMNS, schemas.ROLLUP_KEY, "timestamp",
    [schemas.DATE_PARTITION, "event_hour"], merge_by_key(schemas.ROLLUP_KEY),
)
HOUR_SPEC = TableSpec(
    schemas.HOUR_TABLE, ROLLUP_COLUMNS, schemas.ROLLUP_KEY, "timestamp",
    [schemas.DATE_PARTITION], merge_by_key(schemas.ROLLUP_KEY),
)
QUOTE_SPEC = TableSpec(
    schemas.QUOTE_TABLE, QUOTE_COLUMNS, schemas.QUOTE_KEY, "time",
    [schemas.DATE_PARTITION, "event_hour"], collapse=highest_prices,
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def _remove_own(spark: SparkSession, path: str) -> None:
    """Removes a staging folder this process wrote in the current batch.

    The completion marker goes first, so a removal that stops half-way never
    leaves a copy that looks complete.
    """
    marker_fs, marker = _fs(spark, f"{path}/_SUCCESS")
    marker_fs.delete(marker, False)
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def read_stored(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The table's rows with its partition columns, read with the table's own schema.

    Empty if the table does not exist yet.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], spec.stored_schema)
    rows = spark.read.schema(spec.stored_schema).parquet(path)
    return spec.collapse(rows) if spec.collapse else rows


def read_table_rows(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The table's rows in its public columns."""
    return read_stored(spark, path, spec).select(*spec.columns)


def scan_range(spark: SparkSession, path: str, spec: TableSpec, start, end=None) -> DataFrame:
    """Rows with ``start <= time < end`` (no upper bound when ``end`` is None), reading only those dates.

    The date bounds are derived in Python and filter the partition column, so
    Spark lists and reads only those folders; the time filter is pushed into
    the Parquet scan as well.
    """
    time_col = F.col(spec.time_col)
    date_col = F.col(schemas.DATE_PARTITION)
    cond = (date_col >= F.lit(start.date())) & (time_col >= F.lit(start))
    if end is not None:
        cond = cond & (date_col <= F.lit(end.date())) & (time_col < F.lit(end))
    return read_stored(spark, path, spec).where(cond).select(*spec.columns)


def create_if_absent(spark: SparkSession, path: str, spec: TableSpec) -> bool:
    """Creates an empty table with the spec's schema and partitioning unless one exists.

    Returns True when it created the table.  Readers can then scan the table
    before the first batch lands.
    """
    if path_exists(spark, path):
        return False
    empty = spark.createDataFrame([], spec.stored_schema)
    empty.write.mode("errorifexists").partitionBy(*spec.partitions).parquet(path)
    return True


def write_table(df: DataFrame, path: str, spec: TableSpec, mode: str) -> None:
    """Writes ``df`` partitioned by the table's folders; ``mode`` is one of Spark's save modes."""
    (
        spec.clustered(spec.with_partitions(df.select(*spec.columns)))
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .options(**SYMBOL_SCANS)
        .partitionBy(*spec.partitions)
        .parquet(path)
    )


def overwrite_table(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Replaces the whole table with ``df`` (a rebuild)."""
    write_table(df, path, spec, "overwrite")


def compact(spark: SparkSession, path: str, target: str, spec: TableSpec) -> None:
    """Writes the table at ``path`` anew at ``target``: one row per key, in few files.

    Fails if ``target`` exists.  The old table stays as it is, so a stopped run
    loses nothing; let no writer append to it meanwhile, and use ``target`` from
    then on.
    """
    write_table(read_table_rows(spark, path, spec), target, spec, mode="errorifexists")


def upsert(spark: SparkSession, path: str, updates: DataFrame, spec: TableSpec, batch_id: str) -> None:
    """Merges ``updates`` into the table at ``path`` by key, replayably (see module notes).

    ``batch_id`` names the batch; replaying the same id gives the same table.
    """
    if spec.collapse:
        write_table(updates, path, spec, mode="append")
        return
    staged = f"{path}/{STAGING}/{batch_id}"
    wrote_staging = False
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        batch = spec.with_partitions(updates.select(*spec.columns)).persist()
        try:
            touched = batch.select(*spec.partitions).distinct()
            n_touched = touched.count()
            if n_touched == 0:
                return
            stored = read_stored(spark, path, spec)
            # Only the touched partitions are read: the semi-join on partition
            # columns becomes a dynamic partition-pruning filter on the scan.
            # Their count, just measured, bounds the broadcast side.
            if n_touched <= BROADCAST_ROW_LIMIT:
                touched = F.broadcast(touched)
            stored = stored.join(touched, spec.partitions, "left_semi")
            merged = spec.with_partitions(spec.merge(stored.select(*spec.columns), batch.select(*spec.columns)))
            merged = spec.clustered(merged)
            # Static mode replaces the whole staged folder and leaves Spark's
            # _SUCCESS marker in it; dynamic mode would not write the marker.
            (
                merged.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy(*spec.partitions)
                .parquet(staged)
            )
            wrote_staging = True
        finally:
            batch.unpersist()
    (
        spec.sorted(spark.read.schema(spec.stored_schema).parquet(staged))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**SYMBOL_SCANS)
        .partitionBy(*spec.partitions)
        .parquet(path)
    )
    if wrote_staging:
        _remove_own(spark, staged)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Writes rejected rows, with their reasons, as a Parquet table (replacing an earlier run's)."""
    df.write.mode("overwrite").parquet(path)
