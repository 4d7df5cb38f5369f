"""Run-log and care-statistics reports on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.geodesy import vincenty_inverse
from wayfarer.plans import cohort


def _runs(spark, rows):
    schema = "load bigint, results struct<key:string,timing:double>, base_events_per_user int, periods int, osm_filtered_poi boolean"
    return spark.createDataFrame(rows, schema)


def test_block_label(spark):
    df = spark.createDataFrame([(1, "Diabetes  in pregnancy"), (2, "diabetes mellitus, type two")], "block_id int, description string")
    out = dict(cohort.block_labels(df).collect())
    assert out == {1: "DiabetesInPregnancy", 2: "DiabetesMellitus,TypeTwo"}


def test_crosstab_counts_stays_in_columns(spark):
    stays = spark.createDataFrame(
        [
            (1, 10, 1, 5, 2, 100, dt.date(2015, 1, 1)),  # age 10 -> band 1, M00
            (2, 10, 1, 5, 2, 100, dt.date(2015, 1, 1)),
            (3, 11, 2, 5, 14, 100, dt.date(2015, 1, 1)),  # 70 -> band 5, F60
            (4, 12, 2, -1, 14, 100, dt.date(2015, 1, 1)),  # abroad: excluded
            (5, 13, 2, 5, 14, 999, dt.date(2015, 1, 1)),  # other code
        ],
        "stay_id bigint, patient_no bigint, sex_id int, region_q_id int, ag_id int, pri_diag_id int, exit_date date",
    )
    regions = spark.createDataFrame([(5, "Fünf"), (6, "Sechs")], "region_id int, descr string")
    blocks = spark.createDataFrame([(32, "x", [100, 100])], "block_id int, description string, diagnosis_ids array<int>")
    rep = {r["region_id"]: r for r in cohort.cohort_crosstab(stays, regions, blocks).collect()}
    assert rep[5]["M00diag"] == 2 and rep[5]["F60diag"] == 1 and rep[5]["M15diag"] is None
    assert all(rep[6][c] is None for c in cohort.report_columns())
    counts = cohort.cohort_counts(stays, blocks).filter(F.col("region_q_id") == -1).first()
    assert counts["in_report"] is False and counts["n_stays"] == 1


def test_geodesic_reference_distances():
    assert vincenty_inverse([0.0], [0.0], [1.0], [0.0])[0] == pytest.approx(111319.491, abs=1e-3)
    assert vincenty_inverse([13.0], [47.0], [13.0], [47.0])[0] == 0.0
