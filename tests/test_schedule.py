"""Runs of the schedule and on request against plain Python over small made-up logs."""

import collections
import datetime as dt
import random

from meterflow.operators import schedule

START = dt.datetime(2026, 1, 3)


def test_attempts_fail_during_outages(spark):
    draw = random.Random(5)
    offsets = schedule.attempt_offsets(3, 5)
    assert offsets == [0, 5, 15]
    days = [START + dt.timedelta(days=d) for d in range(40)]
    outages = []
    for day in days:
        for _ in range(draw.randrange(3)):
            begin = day + dt.timedelta(hours=3, seconds=draw.randrange(-8, 18))
            outages.append((draw.choice("ab"), begin, begin + dt.timedelta(seconds=draw.choice([0, 4, 5, 11, 30]))))
    # One outage over several days and reported twice, one that ends as a run begins, and one that ends before
    # the last attempt.
    outages += [("c", days[4], days[7])] * 2 + [("c", days[9], days[9] + dt.timedelta(hours=3))]
    outages.append(("c", days[20], days[20] + dt.timedelta(hours=3, seconds=6)))
    found = schedule.scheduled_runs(
        spark.createDataFrame([("a",), ("b",), ("c",), ("c",), ("d",)], "service_account string"),
        spark.createDataFrame(outages, "service_account string, starts_at timestamp, ends_at timestamp"),
        days[0].date(), days[-1].date(),
    )
    expected = set()
    for account in "abcd":
        for day in days:
            run_at = day + dt.timedelta(hours=3)
            up = [
                not any(a == account and s <= run_at + dt.timedelta(seconds=o) < e for a, s, e in outages)
                for o in offsets
            ]
            expected.add((account, run_at, up.index(True) + 1 if any(up) else 3, "ok" if any(up) else "failed"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert {(r[2], r[3]) for r in rows} == {(1, "ok"), (2, "ok"), (3, "ok"), (3, "failed")}


def test_attempts_after_midnight_belong_to_the_day_before(spark):
    outage = [("a", START + dt.timedelta(hours=23), START + dt.timedelta(days=1, hours=1))]
    found = schedule.scheduled_runs(
        spark.createDataFrame([("a",)], "service_account string"),
        spark.createDataFrame(outage, "service_account string, starts_at timestamp, ends_at timestamp"),
        START.date(), START.date(), run_hour=23, retry_seconds=3600,
    )
    # At 23:00 and 00:00 the platform is out; at 02:00 it answers.
    assert [tuple(r)[2:] for r in found.collect()] == [(3, "ok")]


def test_requests_join_the_pending_run(spark):
    draw = random.Random(6)
    log = [
        (i, draw.choice("aab"), START + dt.timedelta(hours=draw.randrange(24 * 12)),
         draw.choice(["requested", "requested", "finished", "health"]))
        for i in range(300)
    ]
    expected, pending = collections.Counter(), {}
    for _, account, at, entry in sorted(log, key=lambda e: (e[2], e[3] != "finished", e[0])):
        if entry == "requested":
            run = pending.setdefault(account, [at, 0])
            run[1] += 1
        elif entry == "finished" and account in pending:
            first, n = pending.pop(account)
            expected[account, first, at, n] += 1
    for account, (first, n) in pending.items():
        expected[account, first, None, n] += 1
    found = schedule.requested_runs(
        spark.createDataFrame(log, "entry_id long, service_account string, logged_at timestamp, entry string"))
    assert collections.Counter(tuple(r) for r in found.collect()) == expected
