"""Reference SQL of the jobs whose result plain SQL can state.

Each statement runs on DuckDB over the landed tables registered as views
under their table names; the tests compare it with the Spark job.
"""

from __future__ import annotations

from meterflow.functions.text import EDGE_WHITESPACE as _WS


def _trim(expr: str) -> str:
    return f"trim(coalesce({expr}, ''), '{_WS}')"


def _french_date(expr: str) -> str:
    x = _trim(expr)
    d, m, y = (f"TRY_CAST(substr({x}, {a}, {n}) AS INTEGER)" for a, n in ((1, 2), (4, 2), (7, 4)))
    ok = (
        f"regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {m} BETWEEN 1 AND 12 "
        f"AND {d} BETWEEN 1 AND 31 AND {y} >= 1"
    )
    return (
        f"CASE WHEN {ok} THEN CAST(make_date({y}, {m}, 1) AS TIMESTAMP) "
        f"+ ({d} - 1) * INTERVAL 1 DAY END"
    )


def _french_number(expr: str) -> str:
    x = f"trim(regexp_replace(replace(coalesce({expr}, ''), ' ', ''), ',', '.'), '{_WS}')"
    v = (
        f"CASE WHEN {x} = '' THEN 0.0 "
        f"WHEN regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({x} AS DOUBLE) END"
    )
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _metric(expr: str) -> str:
    x = f"lower({_trim(expr)})"
    return f"CASE {x} WHEN 'index' THEN 'index' WHEN 'volume' THEN 'volume_preleve' END"


NORMALIZE_METRIC_LABELS_SQL = f"""
SELECT row_id, {_metric('index_ou_volume')} AS metric_type,
       {_metric('index_ou_volume')} IS NOT NULL AS valid
FROM export_rows
"""

NORMALIZE_NUMBERS_SQL = f"""
SELECT source_table, row_id, value, value IS NOT NULL AS valid FROM (
  SELECT 'export_rows' AS source_table, row_id, {_french_number('mesure')} AS value FROM export_rows
  UNION ALL
  SELECT 'declaration_rows', row_id, {_french_number('volume_preleve_m3')} FROM declaration_rows)
"""

NORMALIZE_FRENCH_DATES_SQL = f"""
SELECT row_id, {_french_date('date_de_mesure')} AS date, {_french_date('date_de_fin')} AS date_end
FROM export_rows
"""

NORMALIZE_IDS_SQL = f"""
SELECT source_table, row_id, source_id, source_id = '' AS empty FROM (
  SELECT 'export_rows' AS source_table, row_id, {_trim('point_de_prelevement')} AS source_id FROM export_rows
  UNION ALL
  SELECT 'declaration_rows', row_id, {_trim('id_point_de_prelevement')} FROM declaration_rows)
"""

CLEAN_METER_EXPORT_SQL = f"""
WITH t AS (
  SELECT row_id, source_file, ord, {_trim('point_de_prelevement')} AS source_id,
         {_metric('index_ou_volume')} AS metric_type, {_french_date('date_de_mesure')} AS date,
         {_french_date('date_de_fin')} AS date_end, {_french_number('mesure')} AS value
  FROM export_rows)
SELECT *, CASE WHEN source_id = '' THEN 'missing_id'
               WHEN metric_type IS NULL THEN 'unknown_metric'
               WHEN date IS NULL THEN 'bad_date'
               WHEN value IS NULL THEN 'bad_value'
               WHEN metric_type = 'volume_preleve' AND date_end IS NULL THEN 'missing_end' END AS reason
FROM t
"""

_NUM = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"

VALIDATE_STATION_RESPONSES_SQL = f"""
WITH t AS (
  SELECT response_id, status, body, coalesce(json_valid(body), false) AS ok_json,
    CASE WHEN json_valid(body) THEN body END AS j FROM station_responses),
s AS (
  SELECT response_id, status, body, ok_json,
    ok_json AND json_type(j, '$.stations') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(CAST(json_extract(j, '$.stations[*]') AS JSON[]), lambda s:
          json_type(s, '$.stationID') = 'VARCHAR' AND json_type(s, '$.datapoints') = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(CAST(json_extract(s, '$.datapoints[*]') AS JSON[]), lambda d:
                coalesce(json_type(d, '$.dateTime') = 'VARCHAR', false)
                AND coalesce(json_type(d, '$.consumption') IN {_NUM}, false))), true))), true)
    AND coalesce(json_type(j, '$.count') IN {_NUM}, false)
    AND json_type(j, '$.unknownStationIds') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(CAST(json_extract(j, '$.unknownStationIds[*]') AS JSON[]),
          lambda u: json_type(u) = 'VARCHAR')), true) AS ok_shape
  FROM t)
SELECT response_id, reason IS NULL AS valid, reason FROM (
  SELECT response_id,
    CASE WHEN NOT coalesce(status BETWEEN 200 AND 299, false) THEN 'http_status'
         WHEN body IS NULL THEN 'no_body'
         WHEN NOT ok_json THEN 'bad_json'
         WHEN NOT coalesce(ok_shape, false) THEN 'bad_shape' END AS reason
  FROM s)
"""

ORACLES: dict[str, str] = {
    "normalize_metric_labels": NORMALIZE_METRIC_LABELS_SQL,
    "normalize_numbers": NORMALIZE_NUMBERS_SQL,
    "normalize_french_dates": NORMALIZE_FRENCH_DATES_SQL,
    "normalize_ids": NORMALIZE_IDS_SQL,
    "clean_meter_export": CLEAN_METER_EXPORT_SQL,
    "validate_station_responses": VALIDATE_STATION_RESPONSES_SQL,
}
