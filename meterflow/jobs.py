"""Runnable jobs: each takes a session and the landing folder of the inputs.

A landing folder holds ``account_declarants``, ``declarant_contexts``,
``export_rows``, ``declaration_rows``, ``station_responses`` and
``sensor_responses`` as Parquet.  Every job returns a lazy DataFrame.  Jobs that
write tables say so; ``plans.tables.JobTables`` reads these back by job name and run
time.  Whole runs take an output folder, by default one under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import config, session
from meterflow.functions import dates
from meterflow.functions import json as J
from meterflow.operators import (
    catalog, payloads, reconcile, reports, resample, routing, schedule, sheets, telemetry,
)
from meterflow.plans.sync import SyncPlan
from meterflow.plans.tables import BUCKETS, FAILURES, PAYLOADS, POINTS, READINGS, REJECTS, JobTables
from meterflow.sources.tables import Landing


def _plan(spark: SparkSession, landing: str, **kw) -> SyncPlan:
    session.prepare(spark)
    return SyncPlan(Landing(spark, landing), **kw)


def _staged_plan(spark: SparkSession, landing: str, **kw) -> SyncPlan:
    """A plan that reads its inputs once, for jobs that compute several things from them."""
    plan = _plan(spark, landing, **kw)
    plan.stage(session.scratch_folder(spark, "sync-inputs"))
    return plan


def _tables(spark: SparkSession, landing: str) -> Landing:
    session.prepare(spark)
    return Landing(spark, landing)


# Catalog -------------------------------------------------------------------

def declarant_scan(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Declarants of each service account from its latest declarant list."""
    t = _tables(spark, landing)
    return catalog.declarant_scan(t["account_declarants"], session.as_utc(run_at))


def legacy_context_scan(spark, landing) -> DataFrame:
    """Point rows of every legacy-format context response."""
    t = _tables(spark, landing)
    pts = catalog.legacy_points(catalog.check_contexts(t["declarant_contexts"]))
    return pts.select(
        "response_id", "declarant_id", "context_pos", "point_pos", "context_id", "point_id",
        "source_point_id", "connector", "cursor_text", "source_file",
    )


def exploitation_context_scan(spark, landing) -> DataFrame:
    """Point rows of every valid exploitation-format context response."""
    t = _tables(spark, landing)
    pts = catalog.exploitation_points(catalog.check_contexts(t["declarant_contexts"]))
    return pts.select(
        "response_id", "declarant_id", "point_pos", "context_id", "point_id", "source_point_id",
        "connector", "cursor_text", "source_file",
    )


def configured_points(spark, landing) -> DataFrame:
    """Exploitation entries kept or dropped by their connector type."""
    t = _tables(spark, landing)
    entries = catalog.exploitation_entries(catalog.check_contexts(t["declarant_contexts"]))
    return entries.select("response_id", "point_pos", "point_id", "connector", "kept")


def validate_catalog(spark, landing) -> DataFrame:
    """Format and validity of every catalog response; writes the rejected responses and contexts."""
    t = _tables(spark, landing)
    rejected = SyncPlan(t, api_until_run=False).catalog_rejects()
    JobTables(spark, landing, "validate_catalog").write(REJECTS, rejected)
    return catalog.validate_catalog(t["account_declarants"], t["declarant_contexts"]).drop("reject_reason")


def catalog_points(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """The metering points of the run at ``run_at``; writes the points table."""
    points = _plan(spark, landing, run_at=run_at).points
    return JobTables(spark, landing, "catalog_points", run_at).write(POINTS, points)


def route_connectors(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Catalog points with a registered connector and its profile."""
    return _plan(spark, landing, run_at=run_at).routed.select(
        "point_key", "connector", "source_point_id", "granularity", "source_type"
    )


def unknown_connectors(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Catalog points whose connector is not registered; writes them as point failures."""
    unknown = _plan(spark, landing, run_at=run_at).unknown.select(
        "point_key", "connector", "source_point_id", "reason"
    )
    return JobTables(spark, landing, "unknown_connectors", run_at).write(FAILURES, unknown)


def resolve_start(spark, landing, run_at=config.DEFAULT_RUN_AT,
                  default_start=config.DEFAULT_START) -> DataFrame:
    """Start instant of every routed point."""
    return _plan(spark, landing, run_at=run_at, default_start=default_start).routed.select(
        "point_key", "start", "from_cursor"
    )


def resolve_source_file(spark, landing, run_at=config.DEFAULT_RUN_AT,
                        default_export=config.DEFAULT_EXPORT_FILE,
                        default_declaration=config.DEFAULT_DECLARATION_FILE) -> DataFrame:
    """Workbook read by every file-backed point."""
    p = _plan(spark, landing, run_at=run_at, default_export=default_export,
              default_declaration=default_declaration)
    return routing.resolve_source_file(p.routed, default_export, default_declaration).select(
        "point_key", "connector", "file"
    )


def request_windows(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """One station or sensor request per API-backed point."""
    p = _plan(spark, landing, run_at=run_at)
    return routing.request_windows(p.routed, p.run_at)


# Sheets --------------------------------------------------------------------

def clean_meter_export(spark, landing) -> DataFrame:
    """Every export row typed, with the reason it is rejected."""
    t = _tables(spark, landing)
    return sheets.clean_meter_export(t["export_rows"]).select(
        "row_id", "source_file", "ord", "source_id", "metric_type", "date", "date_end", "value", "reason"
    )


def clean_declarations(spark, landing) -> DataFrame:
    """Every declaration row typed, with the reason it is rejected."""
    t = _tables(spark, landing)
    return sheets.clean_declarations(t["declaration_rows"]).select(
        "row_id", "source_file", "ord", "source_id", "date", "date_end", "value", "reason"
    )


def normalize_ids(spark, landing) -> DataFrame:
    """Trimmed point ids of both sheet tables, flagging empty ones."""
    from meterflow.functions.text import source_id
    t = _tables(spark, landing)
    ex = t["export_rows"].select(
        F.lit(sheets.EXPORT_TABLE).alias("source_table"), "row_id",
        source_id(F.col("point_de_prelevement")).alias("source_id"),
    )
    de = t["declaration_rows"].select(
        F.lit(sheets.DECLARATION_TABLE).alias("source_table"), "row_id",
        source_id(F.col("id_point_de_prelevement")).alias("source_id"),
    )
    return ex.unionByName(de).withColumn("empty", F.col("source_id") == "")


def normalize_metric_labels(spark, landing) -> DataFrame:
    """Export metric labels mapped to index or volume_preleve."""
    from meterflow.functions.text import metric_type
    t = _tables(spark, landing)
    return t["export_rows"].select(
        "row_id", metric_type(F.col("index_ou_volume")).alias("metric_type")
    ).withColumn("valid", F.col("metric_type").isNotNull())


def normalize_numbers(spark, landing) -> DataFrame:
    """French-formatted measurements of both sheet tables as doubles.

    The cell text is prepared once per row and parsed from that column.
    """
    from meterflow.functions.numbers import number_of_text, number_text
    t = _tables(spark, landing)
    ex = t["export_rows"].select(
        F.lit(sheets.EXPORT_TABLE).alias("source_table"), "row_id",
        number_text(F.col("mesure")).alias("text"),
    )
    de = t["declaration_rows"].select(
        F.lit(sheets.DECLARATION_TABLE).alias("source_table"), "row_id",
        number_text(F.col("volume_preleve_m3")).alias("text"),
    )
    return ex.unionByName(de).select(
        "source_table", "row_id", number_of_text(F.col("text")).alias("value")
    ).withColumn("valid", F.col("value").isNotNull())


def normalize_french_dates(spark, landing) -> DataFrame:
    """Export dates read as exact dd/MM/yyyy."""
    t = _tables(spark, landing)
    return t["export_rows"].select(
        "row_id", dates.french_date(F.col("date_de_mesure")).alias("date"),
        dates.french_date(F.col("date_de_fin")).alias("date_end"),
    )


def normalize_mixed_dates(spark, landing) -> DataFrame:
    """Declaration dates read in French, ISO or US form."""
    t = _tables(spark, landing)
    return t["declaration_rows"].select(
        "row_id", dates.mixed_date(F.col("date_debut")).alias("date"),
        dates.mixed_date(F.col("date_fin")).alias("date_end"),
    )


def normalize_timestamps(spark, landing) -> DataFrame:
    """Every distinct cursor, station dateTime and sensor timestamp text, read.

    Texts of every body that parses count, whether or not its response is accepted.
    """
    t = _tables(spark, landing)

    def elements(frame: DataFrame, *paths: str) -> DataFrame:
        """The elements of arrays of arrays, as ``v``."""
        for path in paths:
            frame = frame.select(F.explode(J.as_array(J.field(F.col("v"), path))).alias("v"))
        return frame

    contexts, stations, sensors = (
        t[name].select(J.parse(F.col("body")).alias("v"))
        for name in ("declarant_contexts", "station_responses", "sensor_responses")
    )
    cursor = "$.mostRecentAvailableDate"
    fields = [
        (elements(contexts, "$.data", "$.points"), cursor),
        (elements(contexts, "$.exploitations"), cursor),
        (elements(stations, "$.stations", "$.datapoints"), "$.dateTime"),
        (elements(sensors, "$"), "$.timestamp"),
    ]
    texts = [rows.select(J.string_at(F.col("v"), path).alias("text")) for rows, path in fields]
    distinct = reduce(DataFrame.unionByName, texts).filter(F.col("text").isNotNull()).distinct()
    return distinct.select("text", dates.iso_timestamp(F.col("text")).alias("ts"))


def match_rows_to_points(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """File points with the clean rows of their workbook carrying their id."""
    return _plan(spark, landing, run_at=run_at).matched.select(
        "point_key", "row_id", "ord", "metric_type", "ts", "value"
    )


def incremental_filter(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Matched file readings strictly after their point's start."""
    return _plan(spark, landing, run_at=run_at).kept.select(
        "point_key", "row_id", "ord", "metric_type", "ts", "value"
    )


def late_readings(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Matched file readings at or before their point's start."""
    return sheets.late_readings(_plan(spark, landing, run_at=run_at).matched)


def accepted_row_count(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Rows kept per successful file point."""
    return _plan(spark, landing, run_at=run_at).row_counts


def unmatched_sheet_rows(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Clean sheet rows that feed no catalog point."""
    p = _plan(spark, landing, run_at=run_at)
    return sheets.unmatched_sheet_rows(p.clean_rows, p.file_points)


def _file_ingest(spark, landing, connector: str, sheet: str, job: str, run_at, **defaults) -> DataFrame:
    p = _plan(spark, landing, run_at=run_at, connectors=(connector,), **defaults)
    tables = JobTables(spark, landing, job, run_at)
    tables.write(REJECTS, p.row_rejects(p.run_at, (sheet,)))
    tables.write(FAILURES, p.failures.filter(F.col("connector") == connector))
    buckets = p.buckets.filter(F.col("connector") == connector).select(
        F.col("run_key").alias("point_key"), "source_point_id", "metric_type", "bucket", "value", "n_readings"
    )
    return tables.write(BUCKETS, buckets)


def meter_export_ingest(spark, landing, run_at=config.DEFAULT_RUN_AT,
                        default_export=config.DEFAULT_EXPORT_FILE) -> DataFrame:
    """Daily index and volume buckets of every meter-export point.

    Writes the buckets, the rejected sheet rows and the failed points.
    """
    return _file_ingest(spark, landing, config.METER_EXPORT, sheets.EXPORT_TABLE, "meter_export_ingest",
                        run_at, default_export=default_export)


def volume_declaration_ingest(spark, landing, run_at=config.DEFAULT_RUN_AT,
                              default_declaration=config.DEFAULT_DECLARATION_FILE) -> DataFrame:
    """Daily volume buckets of every volume-declaration point.

    Writes the buckets, the rejected sheet rows and the failed points.
    """
    return _file_ingest(spark, landing, config.VOLUME_DECLARATION, sheets.DECLARATION_TABLE,
                        "volume_declaration_ingest", run_at, default_declaration=default_declaration)


# API responses -------------------------------------------------------------

def _all_responses(spark, landing, connectors=config.API_CONNECTORS) -> SyncPlan:
    return _plan(spark, landing, run_at=None, api_until_run=False, connectors=connectors)


def validate_station_responses(spark, landing) -> DataFrame:
    """Validity of every station response."""
    return _all_responses(spark, landing).stations.select("response_id", "valid", "reason")


def validate_sensor_responses(spark, landing) -> DataFrame:
    """Validity of every sensor response."""
    return _all_responses(spark, landing).sensors.select(
        "response_id", "valid", "reason", F.col("n_messages").cast("int").alias("n_messages")
    )


def first_matching_station(spark, landing) -> DataFrame:
    """The requested station's entry in each valid station response."""
    st = _all_responses(spark, landing).stations.filter("valid")
    return st.select(
        "response_id", "station_id", "station_pos",
        F.when(F.col("station_pos").isNotNull(), F.size("datapoints")).cast("int").alias("n_datapoints"),
    )


def missing_stations(spark, landing) -> DataFrame:
    """Valid station responses that lack the requested station; writes them as point failures."""
    st = _all_responses(spark, landing).stations
    missing = st.filter(F.col("valid") & F.col("station_pos").isNull()).select(
        "response_id", "station_id", "service_account", "listed_unknown",
        F.lit("station_not_found").alias("reason"),
    )
    return JobTables(spark, landing, "missing_stations").write(FAILURES, missing)


def flatten_datapoints(spark, landing) -> DataFrame:
    """Timestamped volume readings of the requested station of each response.

    Writes the datapoints that are dropped as rejects.
    """
    p = _all_responses(spark, landing)
    JobTables(spark, landing, "flatten_datapoints").write(REJECTS, p.station_rejects)
    return p.station_datapoints.filter(F.col("ts").isNotNull()).select("response_id", "station_id", "pos", "ts", "value")


def extract_sensor_channel(spark, landing) -> DataFrame:
    """Channel-1 index readings of every valid sensor response."""
    r = _all_responses(spark, landing).sensor_readings
    return r.select("response_id", "stream_id", "pos", "message_stream", "ts", "value")


def cap_per_stream(spark, landing, limit: int | None = None) -> DataFrame:
    """Messages within the request limit of each valid sensor response."""
    return telemetry.cap_per_stream(_all_responses(spark, landing).sensors, limit)


def drop_invalid_timestamps(spark, landing) -> DataFrame:
    """Per valid API run, readings dropped for an unreadable timestamp."""
    p = _all_responses(spark, landing)
    ok_st = p.stations.filter(F.col("run_reason").isNull()).select("response_id")
    st = ok_st.join(p.station_datapoints.select("response_id", "ts"), "response_id", "left")
    st = st.groupBy("response_id").agg(
        F.count("ts").alias("n_kept"),
        F.count_if(F.col("ts").isNull() & F.lit(True)).alias("n_null"),
        F.count("*").alias("n_rows"),
    )
    # A response with no datapoints yields one all-null row from the left join.
    st = st.join(p.stations.select("response_id", F.size("datapoints").alias("n_in")), "response_id").select(
        F.lit(config.STATION_CONSUMPTION).alias("connector"), "response_id",
        F.col("n_in").cast("long").alias("n_in"),
        (F.col("n_in") - F.col("n_kept")).cast("long").alias("n_dropped"),
        F.col("n_kept").cast("long").alias("n_kept"),
    )
    ok_se = p.sensors.filter("valid").select("response_id")
    msgs = p.sensor_messages.filter("has_value").groupBy("response_id").agg(
        F.count("*").alias("n_in"), F.count("ts").alias("n_kept")
    )
    se = ok_se.join(msgs, "response_id", "left").select(
        F.lit(config.SENSOR_STREAM).alias("connector"), "response_id",
        F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"),
        (F.coalesce("n_in", F.lit(0)) - F.coalesce("n_kept", F.lit(0))).cast("long").alias("n_dropped"),
        F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
    )
    return st.unionByName(se)


def _api_ingest(spark, landing, connector: str, id_column: str, job: str) -> DataFrame:
    p = _all_responses(spark, landing, (connector,))
    tables = JobTables(spark, landing, job)
    failed = p.api_status.filter(F.col("run_reason").isNotNull())
    tables.write(FAILURES, failed.select("run_key", "connector", "source_point_id", F.col("run_reason").alias("reason")))
    return tables.write(BUCKETS, p.buckets.select(
        F.element_at(F.split("run_key", ":"), -1).cast("long").alias("response_id"),
        F.col("source_point_id").alias(id_column), "metric_type", "bucket", "value", "n_readings",
    ))


def station_consumption_ingest(spark, landing) -> DataFrame:
    """Hourly consumption buckets of every successful station response.

    Writes the buckets and the failed responses with their reasons.
    """
    return _api_ingest(spark, landing, config.STATION_CONSUMPTION, "station_id", "station_consumption_ingest")


def sensor_stream_ingest(spark, landing) -> DataFrame:
    """Quarter-hour index buckets of every successful sensor response.

    Writes the buckets and the failed responses with their reasons.
    """
    return _api_ingest(spark, landing, config.SENSOR_STREAM, "stream_id", "sensor_stream_ingest")


# Readings, buckets, payloads -----------------------------------------------

def union_sources(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Accepted readings of all four connectors in one shape; writes the readings table."""
    readings = _plan(spark, landing, run_at=run_at).readings
    return JobTables(spark, landing, "union_sources", run_at).write(READINGS, readings)


def order_readings(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Readings numbered by time within each series."""
    return resample.order_readings(_staged_plan(spark, landing, run_at=run_at).readings)


def bucket_sum(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Volume sums per series and bucket."""
    p = _plan(spark, landing, run_at=run_at, connectors=config.FILE_CONNECTORS + (config.STATION_CONSUMPTION,))
    b = p.buckets.filter(F.col("metric_type") == config.VOLUME)
    return b.select("run_key", "bucket", "value", "n_readings")


def bucket_last(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Latest meter index per series and bucket."""
    p = _plan(spark, landing, run_at=run_at, connectors=(config.METER_EXPORT, config.SENSOR_STREAM))
    b = p.buckets.filter(F.col("metric_type") == config.INDEX)
    return b.select("run_key", "bucket", "value", "n_readings", "first_ord")


def resample_readings(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Every series bucketed at its own granularity; writes the buckets table."""
    buckets = _plan(spark, landing, run_at=run_at).buckets.select(
        "connector", "run_key", "source_point_id", "metric_type", "granularity", "unit", "bucket",
        "value", "n_readings", "first_ord",
    )
    return JobTables(spark, landing, "resample", run_at).write(BUCKETS, buckets)


def align_buckets(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Bucket starts of every distinct reading instant at all granularities."""
    return resample.align_buckets(_plan(spark, landing, run_at=run_at).readings)


def order_buckets(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Buckets numbered in time order within each series."""
    return resample.order_buckets(_plan(spark, landing, run_at=run_at).buckets)


def multi_granularity_rollup(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Every series at all six granularities."""
    return resample.multi_granularity_rollup(_plan(spark, landing, run_at=run_at).readings)


def custom_bucket_aggregator(spark, landing, rules=None, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Resampling with a named merge rule per metric type."""
    out = resample.custom_resample(_plan(spark, landing, run_at=run_at).readings, rules)
    return out.select("run_key", "metric_type", "bucket", "rule", "value")


def group_series(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Each run's buckets nested into one series per metric type."""
    return _plan(spark, landing, run_at=run_at).series.select(
        "run_key", "metric_type", "series_pos", "granularity", "unit", "n_values", "values"
    )


def reading_extent(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Raw reading range of every successful run."""
    p = _plan(spark, landing, run_at=run_at)
    return payloads.reading_extent(p.runs, p.readings)


def payload_bounds(spark, landing, bounds="reference", run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """min_date and max_date of every payload."""
    p = _plan(spark, landing, run_at=run_at)
    return payloads.payload_bounds(p.runs, p.series, bounds)


def tag_provenance(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Source type and provider metadata of every successful run."""
    return payloads.tag_provenance(_plan(spark, landing, run_at=run_at).runs)


def ingest_summary(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Series and value counts of every envelope (a dry run)."""
    return payloads.ingest_summary(_plan(spark, landing, run_at=run_at).envelopes)


def keep_empty_points(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Successful runs without readings, which still get a payload."""
    return payloads.keep_empty_points(_plan(spark, landing, run_at=run_at).envelopes)


def serialize_payloads(spark, landing, run_at=config.DEFAULT_RUN_AT, out_dir: str | None = None) -> DataFrame:
    """Writes every envelope as one JSON document, to ``out_dir`` if given."""
    docs = payloads.serialize(_staged_plan(spark, landing, run_at=run_at).envelopes)
    if out_dir is not None:
        docs.write.mode("overwrite").parquet(out_dir)
        return spark.read.parquet(out_dir)
    return JobTables(spark, landing, "serialize_payloads", run_at).write(PAYLOADS, docs)


def isolate_point_failures(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Every failed run with its reason; writes the point-failures table."""
    failures = _plan(spark, landing, run_at=run_at).failures
    return JobTables(spark, landing, "isolate_point_failures", run_at).write(FAILURES, failures)


def reject_table(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """All rejected rows, readings, contexts and responses, and failed runs; writes the rejects table."""
    rejects = _plan(spark, landing, run_at=run_at).rejects(all_rows=True)
    return JobTables(spark, landing, "reject_table", run_at).write(REJECTS, rejects)


# Whole runs ----------------------------------------------------------------

def daily_sync(spark, landing, run_at=config.DEFAULT_RUN_AT, out_dir=None) -> DataFrame:
    """The scheduled run; writes points, buckets, payloads, rejects and failures."""
    from meterflow.plans import daily
    return daily.daily_sync(spark, landing, run_at, out_dir)


def restart_after_failure(spark, landing, run_at=config.DEFAULT_RUN_AT, out_dir=None) -> DataFrame:
    """A run stopped part-way and restarted, with the row count of each written table."""
    from meterflow.plans import daily
    return daily.restart_after_failure(spark, landing, run_at, out_dir)


def advance_cursors(spark, landing, run_at=config.DEFAULT_RUN_AT, cursor_dir=None) -> DataFrame:
    """Per routed point, the cursor moved to the latest reading delivered."""
    from meterflow.plans import daily
    return daily.advance_cursors(spark, landing, run_at, cursor_dir)


def _history(spark, landing, last_day, offset_hours=config.RUN_HOUR):
    from meterflow.plans.history import HistoryPlan
    return HistoryPlan(_tables(spark, landing), config.FIRST_RUN_DAY, last_day,
                       dt.timedelta(hours=offset_hours))


def _staged_history(spark, landing, *args):
    plan = _history(spark, landing, *args)
    plan.stage(session.scratch_folder(spark, "history"))
    return plan


def _last_run_day(run_at) -> dt.date:
    run_at = session.as_utc(run_at)
    day = run_at.date()
    return day if run_at.hour * 60 + run_at.minute >= config.RUN_HOUR * 60 else day - dt.timedelta(days=1)


def catalog_snapshot_merge(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Points over every daily catalog from the first run to ``run_at``, merged into the points table."""
    from meterflow.plans import history
    points = history.catalog_snapshot_merge(_history(spark, landing, _last_run_day(run_at)))
    return JobTables(spark, landing, "catalog_snapshot_merge").merge(POINTS, points, "point_key")


def payload_store_merge(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Latest ok envelope of every point up to ``run_at``, merged into the payload store."""
    from meterflow.plans import history
    latest = history.payload_store_merge(_staged_history(spark, landing, _last_run_day(run_at)))
    return JobTables(spark, landing, "payload_store_merge").merge(PAYLOADS, latest, "point_key")


def backfill_payloads(spark, landing, last_day=dt.date(2026, 6, 29)) -> DataFrame:
    """Envelopes of every daily run, each at 04:00 so that its day's fetches count."""
    from meterflow.plans import history
    return history.backfill_payloads(_staged_history(spark, landing, last_day, config.RUN_HOUR + 1))


# Streams -------------------------------------------------------------------

def station_response_stream(spark, landing, out_dir=None) -> DataFrame:
    """Station responses ingested as a stream."""
    from meterflow.streaming import responses
    return responses.station_response_stream(spark, landing, out_dir)


def sensor_response_stream(spark, landing, out_dir=None) -> DataFrame:
    """Sensor responses ingested as a stream."""
    from meterflow.streaming import responses
    return responses.sensor_response_stream(spark, landing, out_dir)


def stream_resample(spark, landing, run_at=config.DEFAULT_RUN_AT, out_dir=None) -> DataFrame:
    """Sheet rows streamed into buckets that late rows update."""
    from meterflow.streaming import sheets as sheet_stream
    return sheet_stream.stream_resample(spark, landing, run_at, out_dir)


def incremental_sync(spark, landing, prev_run_at=None, run_at=config.DEFAULT_RUN_AT,
                     state_dir=None) -> DataFrame:
    """Buckets changed since the previous run, computed from what landed since."""
    from meterflow.plans import incremental
    return incremental.incremental_sync(spark, landing, prev_run_at, run_at, state_dir)


# Sinks ---------------------------------------------------------------------

def payload_sink(spark, landing, run_at=config.DEFAULT_RUN_AT, out_dir=None, url=None,
                 transport_factory=None, token_for=None) -> DataFrame:
    """Deliver the run's envelopes; returns one delivery report row per envelope.

    Without a URL the envelopes are written as JSON lines and recorded by a
    file transport under ``out_dir`` (a dry run).  A URL needs a transport and a
    function that gives each declarant's token.  Envelopes are sent once, while the
    report is written; reading the report sends nothing.
    """
    if url and not (transport_factory and token_for):
        raise ValueError("delivery to a URL needs transport_factory and token_for")
    from meterflow.operators import payloads as P
    from meterflow.sources import transport
    p = _staged_plan(spark, landing, run_at=run_at)
    out_dir = (out_dir or session.scratch_folder(spark, "payloads")).replace("file:", "")
    env = p.envelopes.select("run_key", "declarant_id", F.col("last_run_at").alias("run_at"),
                             P.envelope_json().alias("json"))
    env = session.staged(env, session.scratch_folder(spark, "envelopes"))
    env.select("json").write.mode("overwrite").text(f"{out_dir}/json")
    factory = transport_factory or (lambda: transport.FolderTransport(f"{out_dir}/delivered"))
    report = transport.deliver_payloads(
        env, url or "file://sink", factory, token_for or (lambda d: d or "anonymous")
    )
    path = session.scratch_folder(spark, "delivery-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def custom_source(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Declaration rows read by a user-supplied source, through the shared steps."""
    from meterflow.plans import custom
    return custom.declaration_sheet_as_custom_source(spark, landing, run_at)


# Reports -------------------------------------------------------------------

def declarant_volumes(spark, landing, run_at=config.REPORT_AT) -> DataFrame:
    """Volume each declarant withdrew per month, over all its points and sources."""
    p = _plan(spark, landing, run_at=run_at)
    return reports.declarant_volumes(p.file_points, p.clean_rows, p.routed, p.station_datapoints)


def index_consumption(spark, landing) -> DataFrame:
    """Consumption of each meter between its successive daily indexes."""
    exports = sheets.clean_meter_export(_tables(spark, landing)["export_rows"])
    readings = _all_responses(spark, landing).sensor_readings
    return reports.index_consumption(reports.daily_indexes(exports, readings))


def _volume_rows(t: Landing) -> DataFrame:
    """Accepted volume rows of both sheets with the period that they cover."""
    columns = ["source_file", "source_id", "value", "date", "date_end"]
    exports = sheets.clean_meter_export(t["export_rows"]).filter(F.col("metric_type") == config.VOLUME)
    declared = sheets.clean_declarations(t["declaration_rows"])
    tagged = [
        rows.filter(F.col("reason").isNull()).select(F.lit(name).alias("source_table"), *columns)
        for name, rows in ((sheets.EXPORT_TABLE, exports), (sheets.DECLARATION_TABLE, declared))
    ]
    return tagged[0].unionByName(tagged[1])


def spread_volumes(spark, landing) -> DataFrame:
    """Reported volumes per source and month, spread over the days that they cover."""
    return reports.spread_volumes(_volume_rows(_tables(spark, landing)))


def meter_volume_check(spark, landing) -> DataFrame:
    """Reported volumes of each meter and month beside what its index readings show."""
    t = _tables(spark, landing)
    exports = sheets.clean_meter_export(t["export_rows"])
    volumes = exports.filter(F.col("reason").isNull() & (F.col("metric_type") == config.VOLUME))
    spread = reports.spread_volumes(volumes.withColumn("source_table", F.lit(sheets.EXPORT_TABLE)))
    indexes = reports.daily_indexes(exports)
    return reports.meter_volume_check(spread, reports.index_consumption(indexes))


def coverage_gaps(spark, landing, run_at=config.REPORT_AT) -> DataFrame:
    """Stretches of days in which a metering point delivered no reading."""
    p = _plan(spark, landing, run_at=run_at)
    days = reports.reading_days(
        p.file_points, p.clean_rows, p.routed, p.station_datapoints, p.sensor_readings
    )
    return reports.coverage_gaps(p.routed, days, p.run_at)


def workbook_report(spark, landing, run_at=config.REPORT_AT) -> DataFrame:
    """What became of the rows of each workbook, and how many cells were read leniently."""
    p = _plan(spark, landing, run_at=run_at)
    typed = {
        sheets.EXPORT_TABLE: sheets.clean_meter_export(sheets.loaded_by(p.t["export_rows"], p.run_at)),
        sheets.DECLARATION_TABLE: sheets.clean_declarations(sheets.loaded_by(p.t["declaration_rows"], p.run_at)),
    }
    return reconcile.workbook_report(typed, p.resolved)


def suggest_id_repairs(spark, landing, run_at=config.REPORT_AT) -> DataFrame:
    """The points that unmatched sheet rows may have meant, by a likeness of their ids."""
    p = _plan(spark, landing, run_at=run_at)
    return reconcile.suggest_id_repairs(sheets.unmatched_sheet_rows(p.clean_rows, p.resolved), p.resolved)


# Schedule ------------------------------------------------------------------

def scheduled_sync(spark, landing, run_at=config.DEFAULT_RUN_AT) -> DataFrame:
    """Which attempt of each account's daily run found the platform answering, up to ``run_at``.

    Failed days are those to run again with ``daily_sync`` at their ``run_at``.
    """
    t = _tables(spark, landing)
    return schedule.scheduled_runs(
        t["account_declarants"], t["platform_outages"], config.FIRST_RUN_DAY, _last_run_day(run_at)
    )


def on_demand_sync(spark, landing) -> DataFrame:
    """The runs that requests outside the schedule led to, one pending at a time for each account."""
    return schedule.requested_runs(_tables(spark, landing)["sync_log"])
