"""Spark jobs against their DuckDB reference SQL, on two landed scales."""

import math

import duckdb
import pytest

from meterflow import jobs
from meterflow.oracles import ORACLES

TABLES = ["export_rows", "declaration_rows", "station_responses", "sensor_responses",
          "account_declarants", "declarant_contexts"]
KEYS = {
    "normalize_metric_labels": ["row_id"],
    "normalize_numbers": ["source_table", "row_id"],
    "normalize_french_dates": ["row_id"],
    "normalize_ids": ["source_table", "row_id"],
    "clean_meter_export": ["row_id"],
    "validate_station_responses": ["response_id"],
}
JOBS = {
    "normalize_metric_labels": jobs.normalize_metric_labels,
    "normalize_numbers": jobs.normalize_numbers,
    "normalize_french_dates": jobs.normalize_french_dates,
    "normalize_ids": jobs.normalize_ids,
    "clean_meter_export": jobs.clean_meter_export,
    "validate_station_responses": jobs.validate_station_responses,
}


def oracle_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    df = con.sql(sql).df()
    return df


def same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float) or isinstance(b, float):
        return b is not None and abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)))
    return a == b


def normalize(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if v != v:
        return None
    return v


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_oracle(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    expected = oracle_rows(folder, ORACLES[name])
    got = JOBS[name](spark, folder).toPandas()
    keys = KEYS[name]
    assert len(got) == len(expected)
    cols = list(got.columns)
    exp = {tuple(r[k] for k in keys): r for r in expected.to_dict("records")}
    for row in got.to_dict("records"):
        other = exp[tuple(row[k] for k in keys)]
        for c in cols:
            assert same(normalize(row[c]), normalize(other[c])), (name, c, row, other)
