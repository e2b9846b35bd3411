"""Catalog responses to metering points.

The catalog arrives as JSON responses: one declarant list per service
account, and one context response per declarant in either the legacy format
(``data[].points[]``) or the exploitation format (``exploitations[]``).  Each
response is checked by the exact JSON types it must have; a malformed element
voids its legacy context, or the whole response for the other two shapes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import json as J
from meterflow.functions.dates import iso_timestamp


def latest_per(df: DataFrame, keys: list[str], run_at: dt.datetime | None) -> DataFrame:
    """The response of each key fetched last at or before ``run_at``.

    Ties on ``fetched_at`` go to the greatest ``response_id``.  Only the
    winning id is aggregated, then joined back, so bodies are not shuffled
    through the aggregation.
    """
    if run_at is not None:
        df = df.filter(F.col("fetched_at") <= F.lit(run_at))
    latest_key = (
        F.unix_micros("fetched_at").cast("decimal(38,0)") * F.lit(10**18).cast("decimal(38,0)")
        + F.col("response_id").cast("decimal(38,0)")
    ).cast("decimal(38,0)")
    winners = df.groupBy(*keys).agg(F.max_by("response_id", latest_key).alias("response_id"))
    return df.join(winners, [*keys, "response_id"], "left_semi")


# Declarant lists -----------------------------------------------------------

def _declarant_ok(e: Column) -> Column:
    return J.is_string(J.field(e, "$.declarantUserId")) & J.optional_string(J.field(e, "$.declarantName"))


def check_declarant_lists(responses: DataFrame) -> DataFrame:
    """Adds ``v`` (parsed body), ``elements`` and ``valid`` to declarant lists."""
    v = J.parse(F.col("body"))
    return (
        responses.withColumn("v", v)
        .withColumn("elements", J.as_array(J.field(F.col("v"), "$.data")))
        .withColumn("valid", J.all_of(F.col("elements"), _declarant_ok))
    )


def declarants(responses: DataFrame) -> DataFrame:
    """One row per declarant of every valid declarant list, repeats kept.

    The name defaults to the id when absent; an empty name stays empty.
    """
    checked = check_declarant_lists(responses)
    rows = checked.select(
        "service_account", "response_id",
        F.posexplode(F.when(F.col("valid"), F.col("elements"))).alias("declarant_pos", "e"),
    )
    declarant_id = F.variant_get(F.col("e"), "$.declarantUserId", "string")
    return rows.select(
        "service_account", "response_id",
        F.col("declarant_pos").cast("int").alias("declarant_pos"),
        declarant_id.alias("declarant_id"),
        F.coalesce(J.string_at(F.col("e"), "$.declarantName"), declarant_id).alias("declarant_name"),
    )


def declarant_scan(account_declarants: DataFrame, run_at: dt.datetime | None) -> DataFrame:
    """Declarants of each account from its latest list at ``run_at``.

    An invalid latest list gives no rows for that account; older lists are
    not used as a fallback.
    """
    return declarants(latest_per(account_declarants, ["service_account"], run_at))


# Context responses ---------------------------------------------------------

def _legacy_point_ok(p: Column) -> Column:
    return (
        J.is_string(J.field(p, "$.sourcePointId"))
        & J.is_string(J.field(p, "$.connector"))
        & J.optional_string(J.field(p, "$.pointId"))
        & J.optional_string(J.field(p, "$.mostRecentAvailableDate"))
        & J.optional_string(J.field(p, "$.sourceFile"))
    )


def _legacy_context_ok(c: Column) -> Column:
    return J.is_string(J.field(c, "$.contextId")) & J.all_of(
        J.as_array(J.field(c, "$.points")), _legacy_point_ok
    )


def _connector_ok(c: Column) -> Column:
    return J.optional_record(c) & (
        J.optional_string(J.field(c, "$.type")) & J.optional_record(J.field(c, "$.parameters"))
    )


def _exploitation_ok(e: Column) -> Column:
    return (
        J.is_string(J.field(e, "$.point.id"))
        & J.is_record(J.field(e, "$.point"))
        & J.optional_string(J.field(e, "$.point.name"))
        & J.optional_string(J.field(e, "$.mostRecentAvailableDate"))
        & _connector_ok(J.field(e, "$.connector"))
    )


def check_contexts(responses: DataFrame) -> DataFrame:
    """Classify context responses by format and check their shape.

    Adds ``v``, ``format`` ('legacy', 'exploitations' or 'unparsed'),
    ``elements`` (the data or exploitations array), ``valid`` (for legacy: every
    context valid) and ``success``.
    """
    v = F.col("v")
    data = J.as_array(J.field(v, "$.data"))
    exploitations = J.as_array(J.field(v, "$.exploitations"))
    legacy = data.isNotNull()
    fmt = (
        F.when(legacy, F.lit("legacy"))
        .when(v.isNotNull() & J.record_text(F.col("body")), F.lit("exploitations"))
        .otherwise(F.lit("unparsed"))
    )
    success = J.field(v, "$.success")
    exploitations_ok = (
        J.is_boolean(success) & J.all_of(exploitations, _exploitation_ok)
    )
    return (
        responses.withColumn("v", J.parse(F.col("body")))
        .withColumn("format", fmt)
        .withColumn(
            "elements",
            F.when(F.col("format") == "legacy", data)
            .when(F.col("format") == "exploitations", exploitations),
        )
        .withColumn(
            "valid",
            F.when(F.col("format") == "legacy", J.all_of(F.col("elements"), _legacy_context_ok))
            .when(F.col("format") == "exploitations", exploitations_ok)
            .otherwise(F.lit(False)),
        )
        .withColumn(
            "success",
            F.when(
                (F.col("format") == "exploitations") & J.is_boolean(success),
                F.try_variant_get(success, "$", "boolean"),
            ),
        )
    )


def legacy_contexts(checked: DataFrame) -> DataFrame:
    """Every context of legacy responses with its position and validity."""
    rows = checked.filter(F.col("format") == "legacy").select(
        "response_id", "service_account", "declarant_id",
        F.posexplode("elements").alias("context_pos", "c"),
    )
    return rows.withColumn("context_pos", F.col("context_pos").cast("int")).withColumn(
        "context_valid", _legacy_context_ok(F.col("c"))
    )


def legacy_points(checked: DataFrame) -> DataFrame:
    """Point rows of the valid contexts of legacy responses."""
    contexts = legacy_contexts(checked)
    points = contexts.select(
        "response_id", "service_account", "declarant_id", "context_pos",
        F.variant_get(F.col("c"), "$.contextId", "string").alias("context_id"),
        F.posexplode(
            F.when(F.col("context_valid"), J.as_array(J.field(F.col("c"), "$.points")))
        ).alias("point_pos", "p"),
    )
    p = F.col("p")
    return points.select(
        "response_id", "service_account", "declarant_id", "context_pos",
        F.col("point_pos").cast("int").alias("point_pos"),
        "context_id",
        J.string_at(p, "$.pointId").alias("point_id"),
        J.string_at(p, "$.sourcePointId").alias("source_point_id"),
        J.string_at(p, "$.connector").alias("connector"),
        J.string_at(p, "$.mostRecentAvailableDate").alias("cursor_text"),
        J.string_at(p, "$.sourceFile").alias("source_file"),
    )


def exploitation_entries(checked: DataFrame) -> DataFrame:
    """Every element of valid exploitation responses, with its connector type."""
    rows = checked.filter((F.col("format") == "exploitations") & F.col("valid")).select(
        "response_id", "service_account", "declarant_id",
        F.posexplode("elements").alias("point_pos", "e"),
    )
    e = F.col("e")
    params = J.field(e, "$.connector.parameters")
    source_param = J.field(params, "$.sourcePointId")
    point_id = J.string_at(e, "$.point.id")
    connector = J.string_at(e, "$.connector.type")
    return rows.select(
        "response_id", "service_account", "declarant_id",
        F.col("point_pos").cast("int").alias("point_pos"),
        F.concat(F.lit("declarant:"), F.col("declarant_id")).alias("context_id"),
        point_id.alias("point_id"),
        F.when(J.is_string(source_param), F.try_variant_get(source_param, "$", "string"))
        .otherwise(point_id)
        .alias("source_point_id"),
        connector.alias("connector"),
        J.string_at(e, "$.mostRecentAvailableDate").alias("cursor_text"),
        J.string_at(params, "$.sourceFile").alias("source_file"),
        (F.coalesce(F.length(connector), F.lit(0)) > 0).alias("kept"),
    )


def exploitation_points(checked: DataFrame) -> DataFrame:
    """Point rows of valid exploitation responses with a non-empty connector type."""
    return exploitation_entries(checked).filter("kept").drop("kept")


POINT_COLUMNS = [
    "response_id", "service_account", "declarant_id", "context_pos", "point_pos",
    "context_id", "point_id", "source_point_id", "connector", "cursor_text", "source_file",
]


def context_points(context_responses: DataFrame) -> DataFrame:
    """Point rows of context responses in either format."""
    checked = check_contexts(context_responses)
    legacy = legacy_points(checked).select(POINT_COLUMNS)
    exploit = exploitation_points(checked).withColumn("context_pos", F.lit(0)).select(POINT_COLUMNS)
    return legacy.unionByName(exploit)


def catalog_points(account_declarants: DataFrame, declarant_contexts: DataFrame,
                   run_at: dt.datetime | None) -> DataFrame:
    """The metering points of the run at ``run_at``.

    Each listed declarant takes its latest context response; a declarant
    listed twice repeats its points under each listing.
    """
    listed = declarant_scan(account_declarants, run_at).select(
        "service_account", "declarant_pos", "declarant_id", "declarant_name"
    )
    latest = latest_per(declarant_contexts, ["service_account", "declarant_id"], run_at)
    points = context_points(latest).drop("response_id")
    joined = listed.join(points, ["service_account", "declarant_id"])
    return joined.select(
        F.concat_ws(
            "|", "service_account", F.col("declarant_pos").cast("string"),
            F.col("context_pos").cast("string"), F.col("point_pos").cast("string"),
        ).alias("point_key"),
        "service_account", "declarant_pos", "declarant_id", "declarant_name",
        "context_id", F.col("context_pos").cast("int").alias("context_pos"),
        "point_pos", "point_id", "source_point_id", "connector", "source_file",
        iso_timestamp(F.col("cursor_text")).alias("cursor"),
    )


def validate_catalog(account_declarants: DataFrame, declarant_contexts: DataFrame) -> DataFrame:
    """Shape and validity of every catalog response of both tables."""
    lists = check_declarant_lists(account_declarants).select(
        F.lit("account_declarants").alias("source_table"),
        "response_id",
        F.lit("declarants").alias("format"),
        "valid",
        F.size("elements").alias("n_elements_raw"),
        F.lit(None).cast("int").alias("n_bad_contexts"),
        F.lit(None).cast("boolean").alias("success"),
        F.col("v").isNull().alias("unparsable"),
    )
    checked = check_contexts(declarant_contexts)
    bad_contexts = F.size(F.filter("elements", lambda c: ~_legacy_context_ok(c)))
    contexts = checked.select(
        F.lit("declarant_contexts").alias("source_table"),
        "response_id", "format", "valid",
        F.size("elements").alias("n_elements_raw"),
        F.when(F.col("format") == "legacy", bad_contexts).alias("n_bad_contexts"),
        "success",
        F.col("v").isNull().alias("unparsable"),
    )
    both = lists.unionByName(contexts)
    n_elements = F.when(F.col("elements_known"), F.col("n_elements_raw"))
    return (
        both.withColumn("elements_known", F.coalesce(F.col("n_elements_raw") >= 0, F.lit(False)))
        .select(
            "source_table", "response_id", "format", "valid",
            n_elements.cast("int").alias("n_elements"),
            F.when(~F.col("elements_known"), F.lit(None).cast("int"))
            .when(F.col("format") == "legacy", F.col("n_bad_contexts"))
            .when(F.col("valid"), F.lit(0))
            .otherwise(F.col("n_elements_raw"))
            .cast("int")
            .alias("n_dropped"),
            "success",
            F.when(F.col("valid") | (F.col("format") == "legacy"), F.lit(None).cast("string"))
            .when(F.col("unparsable"), F.lit("bad_json"))
            .otherwise(F.lit("bad_shape"))
            .alias("reject_reason"),
        )
    )
