"""What senders are told about their workbooks, over small made-up sheets."""

import datetime as dt
import os

from pyspark.sql import functions as F

from meterflow import config, jobs
from meterflow.functions import text
from meterflow.operators import reconcile, sheets
from meterflow.plans.sync import SyncPlan
from meterflow.sources.tables import Landing

LOADED = dt.datetime(2026, 2, 1)
POINTS = "point_key string, connector string, source_point_id string, file string, start timestamp"
EXPORTS = ("row_id long, source_file string, ord long, loaded_at timestamp, point_de_prelevement string, "
           "index_ou_volume string, date_de_mesure string, date_de_fin string, mesure string")
DECLARATIONS = ("row_id long, source_file string, ord long, loaded_at timestamp, id_point_de_prelevement string, "
                "date_debut string, date_fin string, volume_preleve_m3 string, volume_rejete_m3 string, usage string")


def points(spark):
    return spark.createDataFrame([
        ("1", config.METER_EXPORT, "Pré-1", "f", dt.datetime(2026, 1, 10)),
        ("2", config.METER_EXPORT, "Pré-1", "f", dt.datetime(2026, 1, 5)),
        ("3", config.METER_EXPORT, "Pré-1", "g", dt.datetime(2026, 1, 1)),
        ("4", config.VOLUME_DECLARATION, "Pré-1", "", dt.datetime(2026, 1, 1)),
        ("5", config.VOLUME_DECLARATION, "d", "f", dt.datetime(2026, 1, 1)),
    ], POINTS)


def exports(spark):
    cells = [
        ("f", "Pré-1", "index", "07/01/2026", "5"),      # newer than one of two starts
        ("f", "Pré-1", "index", "07/01/2026", "5"),      # the same row again
        ("f", "Pré-1", "index", "05/01/2026", " "),      # at the earliest start, blank value
        ("f", " Pré-1 ", "index", "31/02/2026", "1"),    # padded id, date past the month's end
        ("f", "PRE-1", "index", "31/01/2026", "\t"),     # misspelled
        ("f", "", "index", "31/02/2026", ""),            # rejected, so its cells do not count
        ("f", "Pré-1", "index", "2026-01-07", "5"),      # rejected
        ("", "Pré-1", "index", "07/01/2026", "5"),       # no workbook
        ("h", None, None, None, None),
    ]
    rows = [(i, f, i, LOADED, p, m, d, "", v) for i, (f, p, m, d, v) in enumerate(cells)]
    return spark.createDataFrame(rows, EXPORTS)


def declarations(spark):
    cells = [("f", "d", "31/04/2026", "1"), ("f", "d", "2026-01-01", "1"), ("f", "D", "4/31/2026", ""), ("", "pre-1", "1/2/26", "1")]
    rows = [(i, f, i, LOADED, p, d, "", v, "", "") for i, (f, p, d, v) in enumerate(cells)]
    return spark.createDataFrame(rows, DECLARATIONS)


def test_every_row_of_a_workbook_is_accounted_for(spark):
    typed = {sheets.EXPORT_TABLE: sheets.clean_meter_export(exports(spark)),
             sheets.DECLARATION_TABLE: sheets.clean_declarations(declarations(spark))}
    found = reconcile.workbook_report(typed, points(spark)).collect()
    # Rows, then rejected, unmatched, late and delivered ones, then blank and rolled cells.
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        ("export_rows", "f"): (7, 2, 1, 1, 3, 2, 1),
        ("export_rows", ""): (1, 0, 1, 0, 0, 0, 0),
        ("export_rows", "h"): (1, 1, 0, 0, 0, 0, 0),
        ("declaration_rows", "f"): (3, 0, 1, 1, 1, 1, 1),
        ("declaration_rows", ""): (1, 0, 1, 0, 0, 0, 0),
    }
    assert all(r.n_rows == r.n_rejected + r.n_unmatched + r.n_late + r.n_delivered for r in found)


def test_report_agrees_with_matching_and_the_cursor(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    report = jobs.workbook_report(spark, folder)
    totals = report.groupBy().sum("n_unmatched", "n_delivered", "n_late").first()
    plan = SyncPlan(Landing(spark, folder), run_at=config.REPORT_AT)
    unmatched = jobs.unmatched_sheet_rows(spark, folder, config.REPORT_AT).groupBy().sum("n_rows").first()[0]
    fed = plan.matched.groupBy("source_table", "row_id").agg(F.bool_or(F.col("ts") > F.col("start")).alias("new"))
    delivered, late = fed.select(F.count_if("new"), F.count_if(~F.col("new"))).first()
    assert tuple(totals) == (unmatched, delivered, late)
    assert min(totals) > 0


def test_spelling_ignores_case_accents_and_white_space(spark):
    ids = ["Pré-1", "PRÉ - 1", " pre-1 ", "pre1", "́ \t", "", None, "œuf", "ŒUF"]
    found = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "i int, id string").select(
        "i", text.spelling("id").alias("s")).orderBy("i").collect()
    assert [r.s for r in found] == ["pre-1", "pre-1", "pre-1", "pre1", "", "", None, "œuf", "œuf"]


def test_misspelled_ids_and_wrong_workbooks_find_their_point(spark):
    unmatched = spark.createDataFrame([
        ("export_rows", "f", "PRE-1", 4), ("export_rows", "", "Pré-1", 3), ("export_rows", "f", "other", 2),
        ("export_rows", "f", "́", 1), ("declaration_rows", "", "pre-1", 5), ("declaration_rows", "f", "D ", 6),
    ], "source_table string, source_file string, source_id string, n_rows long")
    found = reconcile.suggest_id_repairs(unmatched, points(spark)).collect()
    rows = [(r.source_table, r.source_id, r.point_key, r.file, r.differs, r.n_rows) for r in found]
    assert sorted(rows) == [
        ("declaration_rows", "D ", "5", "f", "id", 6), ("declaration_rows", "pre-1", "4", "", "both", 5),
        ("export_rows", "PRE-1", "1", "f", "id", 4), ("export_rows", "PRE-1", "2", "f", "id", 4),
        ("export_rows", "PRE-1", "3", "g", "both", 4), ("export_rows", "Pré-1", "1", "f", "file", 3),
        ("export_rows", "Pré-1", "2", "f", "file", 3), ("export_rows", "Pré-1", "3", "g", "file", 3),
    ]
