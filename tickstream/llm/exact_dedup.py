"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition makes a sorted run of text digests.  The partitions then
exchange runs in rounds, as in a binomial tree with ``FAN_IN`` children: in
round r a run is sent to the slot whose first r digits come from the digest and
whose other digits are those of its present slot.  The receiver merges the
sorted runs and keeps one row per digest, the one that stays, with the number of
rows behind it.  Of a text held by a third of all rows, a task so receives one row
per run sent to it, and after the last round each digest is in one slot.

Equal means: same SHA-256, same byte length and same independent 64-bit hash,
compared in every merge.  The answer travels back down by way of the first runs,
so no task receives all copies of a common text either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.steps import limit_batches
from tickstream.session import work_dir

FAN_IN = 16
#: Input partitions beyond this number share slots, so a round's shuffle never has more targets.
MOST_SLOTS = FAN_IN**3
_KEY = ["digest", "n_bytes", "check"]
_ROWS = pa.schema(
    [("slot", pa.int32()), ("digest", pa.binary()), *((name, pa.int64()) for name in ("n_bytes", "check", "keep_id", "keep_row", "group_size"))]
)
_RUN = "slot int, digest binary, n_bytes long, check long, keep_id long, keep_row long, group_size long"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the first row of each key of a sorted partition and adds up the group sizes."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]).cast(_ROWS)
        rows = pa.concat_tables([held, rows]).combine_chunks() if held is not None else rows
        if not rows.num_rows:
            continue
        change = np.zeros(rows.num_rows, bool)
        change[0] = True
        for name in ("slot", *_KEY):
            column = rows[name].combine_chunks()
            same = pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
            change[1:] |= ~same
        first = np.flatnonzero(change)
        sizes = np.add.reduceat(rows["group_size"].to_numpy(), first)
        merged = rows.take(pa.array(first)).set_column(6, "group_size", pa.array(sizes))
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).to_batches()
    if held is not None:
        yield from held.to_batches()


def _merged(runs: DataFrame, keep: str) -> DataFrame:
    order = F.desc_nulls_last if keep == "largest" else F.asc_nulls_last
    return runs.sortWithinPartitions("slot", *_KEY, order("keep_id"), "keep_row").mapInArrow(_merge, _RUN)


def _send(slot: Column, digest: Column, step: int, slots: int) -> Column:
    """The next slot: digits of weight ``step`` and above from the digest, the rest from the present slot."""
    target = F.pmod(F.conv(F.substring(F.hex(digest), 1, 12), 16, 10).cast("long"), F.lit(slots))
    return (target - target % step + slot % step).cast("int")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    A null text counts as empty.  ``keep`` is ``largest`` or ``smallest`` id; a
    null id stays only when no other row has the text, and of rows equal in id
    and text exactly one stays.  An empty table gives an empty result.  Other
    columns are ignored, whatever their names.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    spark = docs.sparkSession
    limit_batches(spark)
    root = work_dir(spark, "exact_dedup")
    text = F.coalesce(docs[text_col], F.lit(""))
    docs.select(
        docs[id_col].cast("long").alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(text).alias("check"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    parts = (rows.agg(F.max("part")).first()[0] or 0) + 1
    rounds = 1
    while FAN_IN**rounds < min(parts, MOST_SLOTS):
        rounds += 1
    slots = FAN_IN**rounds
    rows = rows.withColumn("slot", (F.col("part") % slots).cast("int"))

    first = rows.select("slot", *_KEY, F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("group_size"))
    _merged(first, keep).write.parquet(f"{root}/runs")
    runs = merged = spark.read.parquet(f"{root}/runs")
    for r in range(1, rounds + 1):
        sent = merged.withColumn("slot", _send(F.col("slot"), F.col("digest"), FAN_IN ** (rounds - r), slots))
        merged = _merged(sent.repartitionById(slots, "slot"), keep)

    groups = merged.where("group_size > 1").drop("slot")
    # Several runs may hold the same text in one slot; the answer for that slot is one row.
    per_slot = runs.select("slot", *_KEY).join(groups, _KEY).distinct()
    found = rows.join(per_slot, ["slot", *_KEY], "left")
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def row_key(row_id: Column, text_digest: Column) -> Column:
    """A row's id and text as one string that is never null, so that a join and a grouping by it share one shuffle."""
    return F.concat_ws(":", row_id.cast("long").cast("string"), text_digest.cast("string"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """The input rows without copies: one row stays of each group of equal texts, with all its columns.

    Of rows equal in id and text, any one may stay, whatever their other columns.
    """
    stays = find_copies(docs, id_col, text_col, keep).where("kept").select(row_key(F.col(id_col), F.col("text_sha256")).alias("__row"))
    sha = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    return docs.withColumn("__row", row_key(docs[id_col], sha)).join(stays, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the folder's documents have equal texts; the largest ``doc_id`` of a group stays."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
