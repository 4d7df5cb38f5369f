"""Jobs that keep tables or files: merged POIs, way lines with rejects, CSV reports. All rows are made up for the tests."""

import datetime as dt

import pytest

from wayfarer.plans import cohort
from wayfarer.sources import sinks


def test_a_report_is_one_csv_file_named_by_its_block(spark, tmp_path):
    blocks = spark.createDataFrame([(7, "sore throat")], "block_id int, description string")
    report = spark.createDataFrame([(2, "b"), (1, None)], "region_id int, descr string")
    path = cohort.write_crosstab(report, blocks, 7, str(tmp_path))
    assert path == str(tmp_path / "SoreThroat.csv")
    assert (tmp_path / "SoreThroat.csv").read_text().splitlines() == ["region_id,descr", "1,", "2,b"]
    assert [f.name for f in tmp_path.iterdir() if not f.name.startswith(".")] == ["SoreThroat.csv"]
    with pytest.raises(FileExistsError):
        sinks.write_csv(report, path)
