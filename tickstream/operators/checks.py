"""Consistency checks between rollup grains and between reports.

Each check is a full outer join of two small aggregates on their key, with
zero for a missing side and a ``consistent`` flag; ``inconsistent`` keeps the
rows that fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.operators.rollups import floor_to_hour

REL_TOL = 1e-9


def volumes_agree(a: Column, b: Column, rel: float = REL_TOL) -> Column:
    """|a − b| ≤ rel × max(|a|, |b|)."""
    return F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))


def rollup_consistency(minute_rollup: DataFrame, hour_rollup: DataFrame) -> DataFrame:
    """Minute rows summed per hour against the hour row, for every (symbol, hour) in either."""
    minutes = minute_rollup.groupBy("symbol", floor_to_hour(F.col("timestamp")).alias("hour_start")).agg(
        F.sum("total_trades").alias("minute_trades"), F.sum("trades_volume").alias("minute_volume")
    )
    hours = hour_rollup.select(
        "symbol",
        F.col("timestamp").alias("hour_start"),
        F.col("total_trades").alias("hour_trades"),
        F.col("trades_volume").alias("hour_volume"),
    )
    joined = minutes.join(hours, ["symbol", "hour_start"], "full_outer")
    mt = F.coalesce(F.col("minute_trades"), F.lit(0)).cast("bigint")
    ht = F.coalesce(F.col("hour_trades"), F.lit(0)).cast("bigint")
    mv = F.coalesce(F.col("minute_volume"), F.lit(0.0))
    hv = F.coalesce(F.col("hour_volume"), F.lit(0.0))
    return joined.select(
        "symbol",
        "hour_start",
        mt.alias("minute_trades"),
        ht.alias("hour_trades"),
        mv.alias("minute_volume"),
        hv.alias("hour_volume"),
        ((mt == ht) & volumes_agree(mv, hv)).alias("consistent"),
    )


def rollup_consistency_by_grain(both: DataFrame) -> DataFrame:
    """``rollup_consistency`` over the output of ``rollups.rollups_by_grain`` with grains 'minute' and 'hour'.

    Minute rows are re-keyed to their hour and both grains summed side by
    side in one aggregate, so there is no join: every (symbol, hour) present
    in either grain gets one row, and a missing grain sums to zero.
    """
    is_minute = F.col("grain") == "minute"
    is_hour = F.col("grain") == "hour"
    summed = both.groupBy("symbol", floor_to_hour(F.col("timestamp")).alias("hour_start")).agg(
        F.sum(F.when(is_minute, F.col("total_trades")).otherwise(F.lit(0))).cast("bigint").alias("minute_trades"),
        F.sum(F.when(is_hour, F.col("total_trades")).otherwise(F.lit(0))).cast("bigint").alias("hour_trades"),
        F.sum(F.when(is_minute, F.col("trades_volume")).otherwise(F.lit(0.0))).alias("minute_volume"),
        F.sum(F.when(is_hour, F.col("trades_volume")).otherwise(F.lit(0.0))).alias("hour_volume"),
    )
    return summed.withColumn(
        "consistent",
        (F.col("minute_trades") == F.col("hour_trades")) & volumes_agree(F.col("minute_volume"), F.col("hour_volume")),
    )


def report_consistency(trades_rows: DataFrame, volume_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Per-symbol reports summed per hour against the market totals, for hours in both ranges.

    Hours of ``totals`` outside the per-symbol reports' range are left out.
    """
    per_hour_trades = trades_rows.groupBy("hour_start").agg(F.sum("total_trades").alias("report_trades"))
    per_hour_volume = volume_rows.groupBy("hour_start").agg(F.sum("trades_volume").alias("report_volume"))
    rt = F.coalesce(F.col("report_trades"), F.lit(0)).cast("bigint")
    rv = F.coalesce(F.col("report_volume"), F.lit(0.0))
    return (
        totals.join(per_hour_trades, "hour_start", "left")
        .join(per_hour_volume, "hour_start", "left")
        .select(
            "hour_start",
            rt.alias("report_trades"),
            F.col("total_trades"),
            rv.alias("report_volume"),
            F.col("trades_volume"),
            ((rt == F.col("total_trades")) & volumes_agree(rv, F.col("trades_volume"))).alias("consistent"),
        )
    )


def inconsistent(check: DataFrame) -> DataFrame:
    """Rows of a check that fail."""
    return check.where(~F.col("consistent"))
