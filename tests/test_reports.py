"""Reports against plain Python over small made-up readings."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from meterflow.operators import reports

FIRST = dt.date(2026, 1, 20)


def date(days):
    return FIRST + dt.timedelta(days=days)


def at(days, minutes=0):
    return dt.datetime(2026, 1, 20) + dt.timedelta(days=days, minutes=minutes)


def close(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        for a, b in zip(found[key], values, strict=True):
            assert a == b or abs(a - b) < 1e-9, (key, found[key], values)


def test_volumes_are_spread_over_the_days_they_cover(spark):
    draw = random.Random(1)
    rows = []
    for i in range(200):
        start = draw.randrange(60)
        end = draw.choice([None, start - 3, start, start + draw.randrange(90)])
        rows.append(("t", draw.choice(["f", ""]), draw.choice("ab"), float(draw.randrange(-5, 50)),
                     at(start), None if end is None else at(end, 700)))
    schema = "source_table string, source_file string, source_id string, value double, date timestamp, date_end timestamp"
    expected = collections.defaultdict(lambda: [0.0, 0.0, 0])
    for table, file, source, value, start, end in rows:
        days = max((end.date() - start.date()).days, 0) + 1 if end else 1
        covered = [start.date() + dt.timedelta(days=k) for k in range(days)]
        expected[table, file, source, covered[0].replace(day=1)][1] += value
        for month in {d.replace(day=1) for d in covered}:
            line = expected[table, file, source, month]
            line[0] += value * sum(d.replace(day=1) == month for d in covered) / days
            line[2] += 1
    found = reports.spread_volumes(spark.createDataFrame(rows, schema)).collect()
    close({tuple(r)[:4]: tuple(r)[4:] for r in found}, {k: tuple(v) for k, v in expected.items()})
    assert abs(sum(r.volume for r in found) - sum(r.booked for r in found)) < 1e-6


def test_consumption_adds_up_to_the_indexes(spark):
    draw = random.Random(2)
    rows = [
        (i, "f", draw.choice("abc"), draw.choice(["index", "index", "volume_preleve"]), at(draw.randrange(25)),
         float(draw.randrange(100)), draw.randrange(9), draw.choice([None, None, None, "bad_date"]))
        for i in range(150)
    ]
    schema = ("row_id long, source_file string, source_id string, metric_type string, date timestamp, "
              "value double, ord long, reason string")
    messages = [("s", at(1, 5), 3.0), ("s", at(1, 9), 4.0), ("s", at(1, 9), 6.0), ("s", at(4), 5.0)]
    sensors = spark.createDataFrame(messages, "stream_id string, ts timestamp, value double")
    days = {("sensor_responses", "", "s"): {date(1): 6.0, date(4): 5.0}}
    for row_id, file, source, metric, day, value, place, reason in sorted(rows, key=lambda r: (r[6], r[0])):
        if metric == "index" and reason is None:
            days.setdefault(("export_rows", file, source), {})[day.date()] = value
    expected = {}
    for meter, indexes in days.items():
        last = (None, None)
        for day, value in sorted(indexes.items()):
            change = None if last[0] is None else value - last[1]
            expected[*meter, day] = (value, *last, change, change is not None and change < 0)
            last = (day, value)
    indexes = reports.daily_indexes(spark.createDataFrame(rows, schema), sensors)
    found = reports.index_consumption(indexes)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == expected

    volumes = spark.createDataFrame(
        [("export_rows", "f", "a", 10.0, at(0), None), ("export_rows", "f", "z", 1.0, at(0), None),
         ("declaration_rows", "f", "b", 1.0, at(0), None)],
        "source_table string, source_file string, source_id string, value double, date timestamp, date_end timestamp",
    )
    checked = {tuple(r)[:3]: r for r in reports.meter_volume_check(reports.spread_volumes(volumes), found).collect()}
    january = dt.date(2026, 1, 1)
    changes = [v[3] for k, v in expected.items() if k[2] == "a" and k[3].month == 1 and v[3] is not None]
    assert checked["f", "a", january].difference == 10.0 - sum(changes)
    assert checked["f", "a", january].fell == any(c < 0 for c in changes)
    assert tuple(checked["f", "z", january])[3:] == (1.0, None, None, False)
    assert checked["f", "b", january].reported is None
    assert ("", "s", january) not in checked


def test_gaps_bound_the_days_without_a_reading(spark):
    draw = random.Random(3)
    run_at = dt.datetime(2026, 3, 1, 3, tzinfo=dt.timezone.utc)
    last = (run_at.date() - FIRST).days - 1
    # Silent, always read, started today, started late, and points with some readings.
    starts = {"silent": 0, "full": 0, "today": last + 1, "yesterday": last, "late": 30} | {f"p{i}": i for i in range(9)}
    days = {p: set() for p in starts} | {"full": set(range(-5, last + 9))}
    for i in range(9):
        days[f"p{i}"] = {draw.randrange(-5, last + 5) for _ in range(12 * (i % 4))}
    points = spark.createDataFrame([(p, at(s, 200)) for p, s in starts.items()], "point_key string, start timestamp")
    rows = [(p, date(d)) for p, found in days.items() for d in found for _ in range(2)]
    found = reports.coverage_gaps(points, spark.createDataFrame(rows, "point_key string, day date"), run_at)
    expected = set()
    for point, start in starts.items():
        run = []
        for day in range(start + 1, last + 2):
            if day <= last and day not in days[point]:
                run.append(day)
            elif run:
                expected.add((point, date(run[0]), date(run[-1]), len(run), run[-1] == last))
                run = []
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_declarants_count_a_shared_source_once(spark):
    points = "point_key string, service_account string, declarant_id string, connector string, source_point_id string, file string"
    file_points = spark.createDataFrame(
        [("1", "acc", "d1", "aquasys", "a", "f"), ("2", "acc", "d1", "aquasys", "a", "f"),
         ("3", "acc", "d2", "aquasys", "a", "f"), ("4", "acc", "d2", "aquasys", "b", "f"),
         ("5", "acc", "d2", "template_file", "a", "f"), ("6", "acc", "d3", "aquasys", "a", "")], points)
    stations = spark.createDataFrame(
        [("7", "acc", "d1", "willie", "s", None), ("8", "acc", "d1", "willie", "s", None),
         ("9", "other", "d1", "willie", "s", None), ("10", "acc", "d9", "orange_live_objects", "s", None)], points)
    clean = spark.createDataFrame(
        [("aquasys", "f", "a", "volume_preleve", at(0), 5.0), ("aquasys", "f", "a", "volume_preleve", at(0), 5.0),
         ("aquasys", "f", "a", "index", at(0), 900.0), ("aquasys", "f", "b", "volume_preleve", at(20), -2.0),
         ("aquasys", "", "a", "volume_preleve", at(0), 70.0)],
        "connector string, source_file string, source_id string, metric_type string, date timestamp, value double")
    # The second response repeats a reading of the first.
    readings = spark.createDataFrame(
        [("acc", "s", at(1), 1.5), ("acc", "s", at(1), 1.5), ("acc", "s", at(1), 2.5), ("acc", "s", None, 9.0)],
        "service_account string, station_id string, ts timestamp, value double")
    routed = file_points.unionByName(stations)
    found = reports.declarant_volumes(file_points, clean, routed, readings)
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert {tuple(r) for r in found.orderBy(F.col("month")).collect()} == {
        ("acc", "d1", january, 14.0, 2), ("acc", "d2", january, 10.0, 1), ("acc", "d2", february, -2.0, 1)
    }
