"""Tests for modelling jobs on the sample cohort: held-out accuracy, constraints and persisted outputs."""

from __future__ import annotations

import datetime
import statistics

import numpy as np
import pytest
from cohortforge.plans import inputs
from cohortforge.plans.backtest import backtest_by_year
from cohortforge.session import WIDE_ROW_SETTINGS
from tests.support import collect_by_key, write_tables


@pytest.fixture(scope="module")
def records(spark, each_dir):
    return collect_by_key(inputs.records(spark, each_dir), "record_id")


def filter_split(records, split):
    return {key: record for key, record in records.items() if record["split"] == split}


def test_backtest_reports_only_baseline_when_training_data_is_insufficient(
    spark, tmp_path
):
    cases = [
        (None, 0, 1),
        (2019, 6, 1),
        (2020, 0, 5),
        (2020, 0, None),
        (2020, 6, None),
        (2020, 6, 9),
        (2022, 1, 3),
    ]
    rows = [
        {
            "record_id": i,
            "onset_date": year and datetime.date(year, 1, 1),
            "mrs90": mrs90,
            "admission_nihss": nihss,
        }
        for i, (year, mrs90, nihss) in enumerate(cases)
    ]
    assert sorted(
        backtest_by_year(
            spark, write_tables(spark, tmp_path, case_records=rows)
        ).collect()
    ) == [
        (2020, 2, 4, 2, *[None] * 6, 2.5 / 4),
        (2022, 6, 1, 1, *[None] * 6, None),
    ]


def test_backtest_applies_and_resets_wide_row_settings(
    spark, tmp_path, settings_at_writes
):
    rows = [
        {"record_id": year, "onset_date": datetime.date(year, 1, 1), "mrs90": 1}
        for year in (2019, 2020)
    ]
    assert (
        backtest_by_year(
            spark, write_tables(spark, tmp_path, case_records=rows)
        ).count()
        == 1
    )
    assert settings_at_writes == [WIDE_ROW_SETTINGS]
    assert all(spark.conf.get(key, None) is None for key in WIDE_ROW_SETTINGS)
