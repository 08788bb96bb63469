"""Connected components of a table of links, by alternating star operations.

Each round links every node to the smallest node among its neighbours, first
upwards, then downwards, until only stars are left.  The number of rounds grows
with the logarithm of the longest path.  Links stay in Spark; each round is
written to the shared work folder, so a lost executor never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.steps import write_step
from tickstream.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: ``node`` and ``root``.

    ``links`` has two columns of longs.  Loops and repeated links change
    nothing; a node without a link to another has no row; links with a null end
    are ignored.
    """
    spark = links.sparkSession
    root = work_dir(spark, "components")
    edges = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        edges = write_step(edges, f"{root}/{step}")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = up.union(least.where("m < a")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = down.union(least).distinct()
