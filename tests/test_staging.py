"""Jobs read their inputs once, and rows for each run day stay off the driver."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.operators import sheets
from meterflow.plans import daily, incremental
from meterflow.plans.sync import SyncPlan
from meterflow.session import prepare


@pytest.mark.parametrize("job", [jobs.restart_after_failure, jobs.payload_sink, jobs.serialize_payloads, jobs.order_readings])
def test_jobs_read_their_inputs_once(spark, sf001, monkeypatch, job):
    calls, stage = [], SyncPlan.stage
    monkeypatch.setattr(SyncPlan, "stage", lambda plan, folder: (calls.append(folder), stage(plan, folder)))
    job(spark, sf001)
    assert len(calls) == 1


def test_both_runs_of_an_incremental_sync_share_the_sheet_rows(spark, sf001, scratch, monkeypatch):
    calls, typed = [], sheets.typed_rows
    monkeypatch.setattr(sheets, "typed_rows", lambda *args: (calls.append(args), typed(*args))[1])
    changed = incremental.incremental_sync(spark, sf001, state_dir=scratch)
    assert len(calls) == 1 and changed.filter(F.col("changed").isNull()).isEmpty()


def test_the_status_of_a_day_takes_its_counts_from_the_payloads(spark, sf001, scratch, monkeypatch):
    read, write = {}, daily._write

    def record(frame, path):
        read[path.split("/")[-2]] = " ".join(frame.inputFiles())
        write(frame, path)

    monkeypatch.setattr(daily, "_write", record)
    status = daily.daily_sync(spark, sf001, out_dir=scratch, attempts=1)
    assert "/payloads/" in read["status"] and "/buckets/" not in read["status"]
    assert status.filter("status = 'ok' AND n_series IS NULL").isEmpty()


def test_long_texts_go_to_python_a_few_at_a_time(spark):
    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    texts = prepare(spark).range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))
    found = [r.n for r in texts.mapInArrow(rows, "n long").collect()]
    assert sum(found) == 40 and max(found) <= 8
