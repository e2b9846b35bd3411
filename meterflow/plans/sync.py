"""The sync plan: catalog, four connectors, resampling, envelopes, rejects.

``SyncPlan`` builds every intermediate table of one run as a lazy
DataFrame.  Nothing is computed until a job reads one of them, and Catalyst
prunes whatever that job does not need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import config
from meterflow.functions import json as J
from meterflow.operators import catalog, payloads, resample, routing, sheets, telemetry
from meterflow.session import as_utc, staged
from meterflow.sources.tables import Landing

STRING = "string"


class SyncPlan:
    """All tables of a sync at ``run_at`` over the landed ``tables``.

    ``api`` chooses which landed API responses become runs: 'all' (every
    response fetched by ``run_at``, or every response when ``run_at`` is None
    for the API side) or 'latest' (for each catalog point, its latest
    response, as a scheduled run does).
    """

    def __init__(self, tables: Landing, run_at: dt.datetime | str | None = config.DEFAULT_RUN_AT,
                 default_start: dt.datetime = config.DEFAULT_START,
                 default_export: str = config.DEFAULT_EXPORT_FILE,
                 default_declaration: str = config.DEFAULT_DECLARATION_FILE,
                 bounds: str = "reference", api: str = "all", api_until_run: bool = True,
                 connectors: tuple[str, ...] = config.CONNECTORS):
        self.t = tables
        self.run_at = as_utc(run_at)
        self.default_start = as_utc(default_start)
        self.default_export = default_export
        self.default_declaration = default_declaration
        self.bounds = bounds
        self.api = api
        self.api_until = self.run_at if api_until_run else None
        self.connectors = tuple(connectors)

    def stage(self, folder: str) -> None:
        """Read the catalog, the sheets and the API responses once, for all that is computed from them.

        Typed sheet rows, points and API readings are written to ``folder`` and read from there.
        """
        self.points = staged(self.points, f"{folder}/points")
        self.typed_rows = staged(self.typed_rows, f"{folder}/typed_rows")
        stage_responses(self, folder)

    # Catalog ---------------------------------------------------------------

    @cached_property
    def points(self) -> DataFrame:
        return catalog.catalog_points(
            self.t["account_declarants"], self.t["declarant_contexts"], self.run_at
        )

    @cached_property
    def routed(self) -> DataFrame:
        return routing.resolve_start(routing.route_connectors(self.points), self.default_start)

    @cached_property
    def unknown(self) -> DataFrame:
        return routing.unknown_connectors(self.points)

    @cached_property
    def files(self) -> DataFrame:
        return sheets.landed_files(self.t["export_rows"], self.t["declaration_rows"], self.run_at)

    @cached_property
    def resolved(self) -> DataFrame:
        """File-backed points with the workbook that they read."""
        return routing.resolve_source_file(self.routed, self.default_export, self.default_declaration)

    @cached_property
    def file_points(self) -> DataFrame:
        return sheets.file_points_status(self.resolved, self.files)

    # Sheets ----------------------------------------------------------------

    @cached_property
    def typed_rows(self) -> DataFrame:
        """Sheet rows landed by the run, typed or with the reason why they are rejected."""
        return sheets.typed_rows(
            self.t["export_rows"], self.t["declaration_rows"], self.run_at, self.connectors
        )

    @cached_property
    def clean_rows(self) -> DataFrame:
        return self.typed_rows.filter(F.col("reason").isNull()).select(sheets.ROW_COLUMNS)

    @cached_property
    def matched(self) -> DataFrame:
        return sheets.match_rows_to_points(self.file_points, self.clean_rows)

    @cached_property
    def kept(self) -> DataFrame:
        return sheets.incremental_filter(self.matched)

    # API responses ---------------------------------------------------------

    def _responses(self, table: str, id_col: str, connector: str) -> DataFrame:
        df = self.t[table]
        if self.api == "latest":
            wanted = self.routed.filter(F.col("connector") == connector).select(
                "service_account", F.col("source_point_id").alias(id_col)
            ).distinct()
            latest = catalog.latest_per(df, ["service_account", id_col], self.run_at)
            return latest.join(wanted, ["service_account", id_col], "left_semi")
        if self.api_until is not None:
            df = df.filter(F.col("fetched_at") <= F.lit(self.api_until))
        return df

    @cached_property
    def stations(self) -> DataFrame:
        return telemetry.check_station_responses(
            self._responses("station_responses", "station_id", config.STATION_CONSUMPTION)
        )

    @cached_property
    def station_datapoints(self) -> DataFrame:
        return telemetry.station_datapoints(self.stations)

    @cached_property
    def sensors(self) -> DataFrame:
        return telemetry.check_sensor_responses(
            self._responses("sensor_responses", "stream_id", config.SENSOR_STREAM)
        )

    @cached_property
    def sensor_messages(self) -> DataFrame:
        return telemetry.sensor_messages(self.sensors)

    @cached_property
    def sensor_readings(self) -> DataFrame:
        return telemetry.extract_sensor_channel(self.sensor_messages)

    # Readings and buckets --------------------------------------------------

    @cached_property
    def readings(self) -> DataFrame:
        """Readings of the selected connectors; unselected ones are not planned."""
        parts = []
        files = [c for c in self.connectors if c in config.FILE_CONNECTORS]
        if files:
            kept = self.kept
            if len(files) < len(config.FILE_CONNECTORS):
                kept = kept.filter(F.col("connector").isin(*files))
            parts.append(resample.file_readings(kept))
        if config.STATION_CONSUMPTION in self.connectors:
            parts.append(resample.station_readings(self.station_datapoints))
        if config.SENSOR_STREAM in self.connectors:
            parts.append(resample.sensor_readings(self.sensor_readings))
        return resample.union_sources(*parts)

    @cached_property
    def buckets(self) -> DataFrame:
        return resample.resample(self.readings)

    @cached_property
    def series(self) -> DataFrame:
        return payloads.group_series(self.buckets)

    # Runs, failures, envelopes ---------------------------------------------

    @cached_property
    def api_status(self) -> DataFrame:
        """Every API run of the selected connectors, with its failure reason or null."""
        parts = []
        if config.STATION_CONSUMPTION in self.connectors:
            parts.append(api_status(self.stations, config.STATION_CONSUMPTION, "station_id"))
        if config.SENSOR_STREAM in self.connectors:
            parts.append(api_status(self.sensors, config.SENSOR_STREAM, "stream_id"))
        if not parts:
            return api_status(self.stations, config.STATION_CONSUMPTION, "station_id").limit(0)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def failures(self) -> DataFrame:
        """Failed runs: unknown connector, missing file, or a rejected API response."""
        cols = ["run_key", "connector", "source_point_id", "reason"]
        unknown = self.unknown.select(F.col("point_key").alias("run_key"), "connector",
                                      "source_point_id", "reason")
        missing = self.file_points.filter("missing_file").select(
            F.col("point_key").alias("run_key"), "connector", "source_point_id",
            F.lit("missing_file").alias("reason"),
        )
        api = self.api_status.filter(F.col("run_reason").isNotNull()).select(
            "run_key", "connector", "source_point_id", F.col("run_reason").alias("reason")
        )
        return unknown.select(cols).unionByName(missing.select(cols)).unionByName(api.select(cols))

    @cached_property
    def ok_file_points(self) -> DataFrame:
        return self.file_points.filter(~F.col("missing_file"))

    @cached_property
    def row_counts(self) -> DataFrame:
        return sheets.accepted_row_count(self.ok_file_points, self.kept)

    @property
    def _uncounted_file_runs(self) -> DataFrame:
        """Successful file runs; their envelopes count the rows from the buckets."""
        return self.ok_file_points.select(
            F.col("point_key").alias("run_key"), "point_key", "connector", "service_account",
            "source_point_id", "point_id", "declarant_id", "context_id",
            F.lit(self.run_at).cast("timestamp").alias("last_run_at"),
        )

    @cached_property
    def file_runs(self) -> DataFrame:
        return self._uncounted_file_runs.join(self.row_counts.drop("connector"), "point_key", "left")

    @cached_property
    def api_point_of(self) -> DataFrame:
        """For each (account, connector, source id), one catalog point to cite.

        Several catalog entries may share a source id; the smallest
        point_key is cited in the envelope of an API run.
        """
        api = self.routed.filter(F.col("connector").isin(*config.API_CONNECTORS))
        return api.groupBy("service_account", "connector", "source_point_id").agg(
            F.min_by(F.struct("point_key", "point_id", "declarant_id", "context_id"), "point_key").alias("p")
        ).select("service_account", "connector", "source_point_id", "p.*")

    @cached_property
    def api_runs(self) -> DataFrame:
        ok = self.api_status.filter(F.col("run_reason").isNull())
        return ok.join(self.api_point_of, ["service_account", "connector", "source_point_id"], "left").select(
            "run_key", "point_key", "connector", "service_account", "source_point_id", "point_id",
            "declarant_id", "context_id", F.col("fetched_at").alias("last_run_at"),
            F.lit(None).cast("long").alias("row_count"),
        )

    @cached_property
    def runs(self) -> DataFrame:
        """Every successful run."""
        return self.file_runs.unionByName(self.api_runs)

    @cached_property
    def envelopes(self) -> DataFrame:
        runs = self._uncounted_file_runs.unionByName(self.api_runs.drop("row_count"))
        return payloads.build_envelopes(runs, self.series, self.bounds)

    # Daily view: one row per catalog point ----------------------------------

    @cached_property
    def api_choice(self) -> DataFrame:
        """Each API point with its latest response at ``run_at``, if any."""
        api_points = self.routed.filter(F.col("connector").isin(*config.API_CONNECTORS))
        status = self.api_status.withColumn(
            "pick", F.struct("fetched_at", "response_id")
        )
        latest = status.groupBy("service_account", "connector", "source_point_id").agg(
            F.max_by(F.struct("run_key", "run_reason", "fetched_at"), "pick").alias("r")
        ).select("service_account", "connector", "source_point_id", "r.*")
        return api_points.join(latest, ["service_account", "connector", "source_point_id"], "left")

    @cached_property
    def daily_runs(self) -> DataFrame:
        """Successful runs of the day, one per ok catalog point, with its metadata."""
        api_ok = self.api_choice.filter(F.col("run_key").isNotNull() & F.col("run_reason").isNull()).select(
            "run_key", "point_key", "connector", "service_account", "source_point_id", "point_id",
            "declarant_id", "context_id", F.col("fetched_at").alias("last_run_at"),
        )
        return self._uncounted_file_runs.unionByName(api_ok)

    @cached_property
    def daily_envelopes(self) -> DataFrame:
        return payloads.build_envelopes(self.daily_runs, self.series, self.bounds)

    @cached_property
    def daily_counts(self) -> DataFrame:
        """Series, values and sheet rows of each envelope of the day."""
        return self.daily_envelopes.select("point_key", "n_series", "n_values", "row_count")

    @cached_property
    def daily_status(self) -> DataFrame:
        """One row per catalog point: ok, failed or skipped, with counts when ok."""
        unknown = self.unknown.select(
            "point_key", "connector", F.col("point_key").alias("run_key"),
            F.lit("skipped").alias("status"), F.lit("unknown_connector").alias("reason"),
        )
        files = self.file_points.select(
            "point_key", "connector", F.col("point_key").alias("run_key"),
            F.when(F.col("missing_file"), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
            F.when(F.col("missing_file"), F.lit("missing_file")).alias("reason"),
        )
        api = self.api_choice.select(
            "point_key", "connector", "run_key",
            F.when(F.col("run_key").isNull() | F.col("run_reason").isNotNull(), F.lit("failed"))
            .otherwise(F.lit("ok")).alias("status"),
            F.when(F.col("run_key").isNull(), F.lit("no_response"))
            .otherwise(F.col("run_reason")).alias("reason"),
        )
        every = unknown.unionByName(files).unionByName(api)
        return every.join(self.daily_counts, "point_key", "left").select(
            "point_key", "connector", "run_key", "status", "reason",
            F.when(F.col("status") == "ok", F.col("row_count")).cast("long").alias("row_count"),
            F.when(F.col("status") == "ok", F.col("n_series")).cast("int").alias("n_series"),
            F.when(F.col("status") == "ok", F.col("n_values")).cast("long").alias("n_values"),
        )

    # Rejects ---------------------------------------------------------------

    def row_rejects(self, until: dt.datetime | None, tables: tuple[str, ...] = sheets.TABLES) -> DataFrame:
        """Sheet rows landed by ``until`` that cleaning rejects."""
        typed = self.typed_rows
        if until != self.run_at:
            typed = sheets.typed_rows(self.t["export_rows"], self.t["declaration_rows"], until)
        return typed.filter(F.col("source_table").isin(*tables) & F.col("reason").isNotNull()).select(
            *_reject_columns("row", F.col("source_table"), F.col("row_id"), raw=F.col("raw"))
        )

    @property
    def station_rejects(self) -> DataFrame:
        """Station datapoints dropped for an unreadable timestamp."""
        return self._bad_timestamps(self.station_datapoints, "station_responses", config.STATION_CONSUMPTION)

    @property
    def sensor_rejects(self) -> DataFrame:
        """Sensor readings dropped for an unreadable timestamp."""
        messages = self.sensor_messages.filter("has_value")
        return self._bad_timestamps(messages, "sensor_responses", config.SENSOR_STREAM)

    def _bad_timestamps(self, readings: DataFrame, table: str, connector: str) -> DataFrame:
        run_key = F.concat(F.lit(connector + ":"), F.col("response_id").cast(STRING))
        return readings.filter(F.col("ts").isNull()).withColumn("reason", F.lit("bad_timestamp")).select(
            *_reject_columns("reading", F.lit(table), F.col("response_id"), F.col("pos"), run_key, F.col("raw"))
        )

    def catalog_rejects(self, catalog_responses: str = "all") -> DataFrame:
        """Rejected catalog responses, and bad contexts of others; 'latest' reads what the run does."""
        ad, dc = self.t["account_declarants"], self.t["declarant_contexts"]
        if catalog_responses == "latest":
            ad = catalog.latest_per(ad, ["service_account"], self.run_at)
            dc = catalog.latest_per(dc, ["service_account", "declarant_id"], self.run_at)
        contexts = catalog.legacy_contexts(catalog.check_contexts(dc)).filter(~F.col("context_valid"))
        contexts = contexts.withColumn("reason", F.lit("bad_shape")).select(*_reject_columns(
            "context", F.lit("declarant_contexts"), F.col("response_id"), F.col("context_pos"), raw=J.text_of(F.col("c"))
        ))
        bodies = ad.select(F.lit("account_declarants").alias("source_table"), "response_id", "body").unionByName(
            dc.select(F.lit("declarant_contexts").alias("source_table"), "response_id", "body")
        )
        rejected = catalog.validate_catalog(ad, dc).filter(F.col("reject_reason").isNotNull())
        responses = rejected.join(bodies, ["source_table", "response_id"]).withColumn(
            "reason", F.col("reject_reason")
        ).select(*_reject_columns("response", F.col("source_table"), F.col("response_id"), raw=F.col("body")))
        return contexts.unionByName(responses)

    @property
    def run_rejects(self) -> DataFrame:
        """Failed runs in the form of rejects."""
        table = F.when(F.col("connector") == config.STATION_CONSUMPTION, F.lit("station_responses")).when(
            F.col("connector") == config.SENSOR_STREAM, F.lit("sensor_responses")
        )
        ref = F.when(
            F.col("connector").isin(*config.API_CONNECTORS),
            F.element_at(F.split("run_key", ":"), -1).try_cast("long"),
        )
        return self.failures.select(*_reject_columns("run", table, ref, run_key=F.col("run_key")))

    def rejects(self, all_rows: bool = False, catalog_responses: str = "all") -> DataFrame:
        """Every rejected row, reading, context and response, and every failed run.

        ``all_rows`` includes sheet rows landed after ``run_at``;
        ``catalog_responses`` is 'all' or 'latest' (those the run read).
        """
        return _union([
            self.row_rejects(None if all_rows else self.run_at), self.station_rejects, self.sensor_rejects,
            self.catalog_rejects(catalog_responses), self.run_rejects,
        ])


def stage_responses(plan, folder: str) -> None:
    """Read each API response of a plan once; its status and readings then come from ``folder``.

    The plan gets ``station_datapoints``, ``sensor_messages``, ``sensor_readings`` and ``api_status``.
    """
    stations = staged(telemetry.station_datapoints(plan.stations, every_response=True), f"{folder}/stations")
    sensors = staged(telemetry.sensor_messages(plan.sensors, every_response=True), f"{folder}/sensors")
    plan.station_datapoints = stations.filter(F.col("pos").isNotNull())
    plan.sensor_messages = sensors.filter(F.col("pos").isNotNull())
    plan.sensor_readings = telemetry.extract_sensor_channel(plan.sensor_messages)
    first = F.coalesce("pos", F.lit(0)) == 0
    plan.api_status = api_status(
        stations.filter(first), config.STATION_CONSUMPTION, "station_id"
    ).unionByName(api_status(sensors.filter(first), config.SENSOR_STREAM, "stream_id"))


def api_status(checked: DataFrame, connector: str, id_col: str) -> DataFrame:
    """The runs of a connector's checked responses, with their failure reason or null."""
    return checked.select(
        F.concat(F.lit(connector + ":"), F.col("response_id").cast(STRING)).alias("run_key"),
        F.lit(connector).alias("connector"),
        "response_id", "service_account",
        F.col(id_col).alias("source_point_id"), "fetched_at", "run_reason",
    )


def _reject_columns(scope: str, table: Column, ref: Column, pos: Column | None = None,
                    run_key: Column | None = None, raw: Column | None = None) -> list[Column]:
    """The columns of a reject; its ``reason`` is a column already."""
    null = F.lit(None)
    return [
        F.lit(scope).alias("scope"), table.alias("source_table"), ref.alias("ref"),
        (null if pos is None else pos).cast("int").alias("pos"),
        (null if run_key is None else run_key).cast(STRING).alias("run_key"),
        F.col("reason"), (null if raw is None else raw).cast(STRING).alias("raw"),
    ]


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
