"""What operators share in how they run: intermediate tables, and the size of the batches that Python gets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Has the session send rows to Python in batches of some megabytes, however long the texts are.

    An executor holds each task's batch several times: as Arrow buffers on the way to
    Python and back, and there beside what is made from it.  Spark's own limit of
    64 MB thus takes hundreds of megabytes per core beside the heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def write_step(table: DataFrame, path: str) -> DataFrame:
    """Writes a table to shared storage and reads it back.

    The shuffle files that making it took are deleted at once, so an operator's
    disk use is that of its largest step and not of all steps together.
    """
    spark = table.sparkSession
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        table.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(table.schema).parquet(path)
