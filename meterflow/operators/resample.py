"""One readings table for all sources, and resampling into UTC buckets.

Readings carry ``run_key`` (one run of a connector), ``metric_type``,
``granularity``, ``ts``, ``value`` and ``ord`` (input order).  Volumes add up
within a bucket; an index is a state, so a bucket keeps the reading with the
latest (ts, ord), the later input row winning ties.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow import config
from meterflow.functions import buckets

READING_COLUMNS = [
    "connector", "run_key", "source_point_id", "metric_type", "granularity", "unit", "ts",
    "value", "ord",
]

# Scale of the ordering key: ord must lie in [0, 10^18).
_ORD_SCALE = 10**18


def order_key(ts: Column, ord_: Column) -> Column:
    """(ts, ord) packed into one decimal, so ``max_by`` keeps a hash aggregate.

    A struct key would force a sort-based aggregate; a DECIMAL(38, 0) is a
    fixed-size aggregation buffer.
    """
    return (
        F.unix_micros(ts).cast("decimal(38,0)") * F.lit(_ORD_SCALE).cast("decimal(38,0)")
        + ord_.cast("decimal(38,0)")
    ).cast("decimal(38,0)")


def file_readings(kept: DataFrame) -> DataFrame:
    return kept.select(
        "connector", F.col("point_key").alias("run_key"), "source_point_id", "metric_type",
        F.lit("1 day").alias("granularity"), F.lit(config.UNIT).alias("unit"), "ts", "value", "ord",
    )


def station_readings(datapoints: DataFrame) -> DataFrame:
    return datapoints.filter(F.col("ts").isNotNull()).select(
        F.lit(config.STATION_CONSUMPTION).alias("connector"),
        F.concat(F.lit(config.STATION_CONSUMPTION + ":"), F.col("response_id").cast("string")).alias("run_key"),
        F.col("station_id").alias("source_point_id"),
        F.lit(config.VOLUME).alias("metric_type"), F.lit("1 hour").alias("granularity"),
        F.lit(config.UNIT).alias("unit"), "ts", "value", F.col("pos").cast("long").alias("ord"),
    )


def sensor_readings(readings: DataFrame) -> DataFrame:
    return readings.select(
        F.lit(config.SENSOR_STREAM).alias("connector"),
        F.concat(F.lit(config.SENSOR_STREAM + ":"), F.col("response_id").cast("string")).alias("run_key"),
        F.col("stream_id").alias("source_point_id"),
        F.lit(config.INDEX).alias("metric_type"), F.lit("15_minutes").alias("granularity"),
        F.lit(config.UNIT).alias("unit"), "ts", "value", F.col("pos").cast("long").alias("ord"),
    )


def union_sources(*parts: DataFrame) -> DataFrame:
    """UNION ALL of readings in the common shape; repeats are kept."""
    out = None
    for p in parts:
        p = p.select(READING_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


SERIES_KEYS = ["connector", "run_key", "source_point_id", "metric_type", "granularity", "unit"]


def resample(readings: DataFrame,
             rules: Mapping[str, Callable[[Column, Column], Column]] | None = None) -> DataFrame:
    """Bucket every series at its own granularity.

    One hash aggregation with map-side combine: a hot point is reduced to
    one partial row per bucket in each task before the shuffle.
    ``rules`` optionally maps a metric type to an aggregate of (value, key).
    """
    bucketed = readings.withColumns(
        {"bucket": buckets.align(F.col("ts"), F.col("granularity")),
         "okey": order_key(F.col("ts"), F.col("ord"))}
    )
    is_index = F.col("metric_type") == config.INDEX
    if rules:
        value = None
        for metric, rule in rules.items():
            agg = rule(F.col("value"), F.col("okey"))
            value = (F.when if value is None else value.when)(F.col("metric_type") == metric, agg)
        value = value.otherwise(F.lit(None).cast("double"))
    else:
        value = F.when(is_index, F.max_by("value", "okey")).otherwise(F.sum("value"))
    return bucketed.groupBy(*SERIES_KEYS, "bucket").agg(
        value.alias("value"),
        F.count("*").alias("n_readings"),
        F.min("ord").alias("first_ord"),
    )


# Merge rules by name, each an aggregate of (value, ordering key).
RULES: dict[str, Callable[[Column, Column], Column]] = {
    "sum": lambda v, k: F.sum(v),
    "last": lambda v, k: F.max_by(v, k),
    "first": lambda v, k: F.min_by(v, k),
    "max": lambda v, k: F.max(v),
    "min": lambda v, k: F.min(v),
    "count": lambda v, k: F.count(v).cast("double"),
}
DEFAULT_RULES = {config.VOLUME: "sum", config.INDEX: "last"}


def custom_resample(readings: DataFrame, rules: Mapping[str, str] | None = None) -> DataFrame:
    """Resample with a named merge rule per metric type."""
    names = dict(DEFAULT_RULES if rules is None else rules)
    out = resample(readings, {m: RULES[r] for m, r in names.items()})
    rule_col = F.create_map(*[x for m, r in names.items() for x in (F.lit(m), F.lit(r))])
    return out.withColumn("rule", F.try_element_at(rule_col, F.col("metric_type")))


def multi_granularity_rollup(readings: DataFrame) -> DataFrame:
    """Every series at all six granularities in one aggregation.

    Each reading is expanded to its six bucket starts inside the map stage;
    the partial aggregation collapses them before the single shuffle.
    """
    labels = list(buckets.ALIGNERS)
    expanded = readings.select(
        "run_key", "metric_type", "value", "ord",
        order_key(F.col("ts"), F.col("ord")).alias("okey"),
        F.inline(F.array(*[
            F.struct(F.lit(g).alias("granularity"), buckets.ALIGNERS[g](F.col("ts")).alias("bucket"))
            for g in labels
        ])),
    )
    is_index = F.col("metric_type") == config.INDEX
    return expanded.groupBy("run_key", "metric_type", "granularity", "bucket").agg(
        F.when(is_index, F.max_by("value", "okey")).otherwise(F.sum("value")).alias("value"),
        F.count("*").alias("n_readings"),
    )


def align_buckets(readings: DataFrame) -> DataFrame:
    """Distinct reading instants with their bucket start at every granularity."""
    ts = readings.select("ts").distinct()
    return ts.select(
        "ts",
        *[buckets.ALIGNERS[g](F.col("ts")).alias("b_" + g.replace("1 ", "")) for g in buckets.ALIGNERS],
    )


def order_readings(readings: DataFrame) -> DataFrame:
    """Number each series' readings by (ts, ord).

    A hot series is not sorted in one task: readings are numbered within each
    UTC day, and each day is offset by the running count of the series'
    earlier days, computed over one small row per day.
    """
    series = ["run_key", "metric_type"]
    dayed = readings.withColumn("day", buckets.day(F.col("ts")))
    within = Window.partitionBy(*series, "day").orderBy("ts", "ord")
    numbered = dayed.withColumn("rn", F.row_number().over(within))
    days = dayed.groupBy(*series, "day").agg(F.count("*").alias("n"))
    running = Window.partitionBy(*series).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.withColumn("offset", F.coalesce(F.sum("n").over(running), F.lit(0)))
    return numbered.join(offsets.select(*series, "day", "offset"), [*series, "day"]).select(
        "run_key", "metric_type", "ord", (F.col("offset") + F.col("rn")).cast("long").alias("seq"),
        "ts", "value",
    )


def order_buckets(resampled: DataFrame) -> DataFrame:
    """Number each series' buckets in ascending time."""
    w = Window.partitionBy("run_key", "metric_type").orderBy("bucket")
    return resampled.select(
        "run_key", "metric_type", "bucket", F.row_number().over(w).cast("long").alias("seq")
    )
