"""Tests for the cleaning steps on individual values. All test data is synthetic."""

from __future__ import annotations

from cohortforge.operators.cleaning import Vocabulary, clean
from cohortforge.operators.cohort import undated_entries, with_split
from cohortforge.operators.frames import literal_table
from cohortforge.plans.intake import clean_registry, coercion_losses
from tests.support import write_tables

TRANSLATIONS = {
    "ja": "Yes",
    "nix": "N/A",
    "eins": "zwei",
    "zwei": "Two",
    "null": "0",
    "it's \\": "quoted",
}


def cleaned(spark, column, values, translations=TRANSLATIONS):
    raw_df = literal_table(
        spark, [(value, value) for value in values], f"entered string, {column} string"
    )
    return dict(clean(raw_df, Vocabulary(translations)).collect())


def test_trims_text_translates_once_and_nulls_missing_values(spark):
    expected = {
        "  eins \n": "zwei",
        "zwei": "Two",
        "EINS": "EINS",
        "nix": None,
        "n/A": None,
        " ? ": None,
        "\t": None,
        "No finding": "No finding",
        "two  spaces": "two  spaces",
        "​zero width": "​zero width",
        "it's \\": "quoted",
    }
    assert cleaned(spark, "etiology", expected) == expected


def test_cleans_text_without_translations(spark):
    assert cleaned(spark, "etiology", [" eins "], {}) == {" eins ": "eins"}


def test_parses_only_finite_ascii_decimals(spark):
    valid = {" 7 ": 7.0, "-.5": -0.5, "5.": 5.0, "+1.5e+1": 15.0, "null": 0.0}
    invalid = dict.fromkeys(
        ["7,5", "7d", "0x1F", "Infinity", "1e999", "１２", "1 2", ">7", "-", "."]
    )
    assert cleaned(spark, "age", valid | invalid) == valid | invalid


def test_parses_yes_no_tokens(spark):
    expected = {
        "ja": 1,
        "ANO": 1,
        "True": 1,
        "y": 1,
        "1": 1,
        "Ne": 0,
        "N": 0,
        "null": 0,
        "1.0": None,
        "maybe": None,
    }
    assert cleaned(spark, "smoking", expected) == expected


def test_normalizes_tici_grades(spark):
    valid = {
        "IIb": "2b",
        "TICI 2c": "2c",
        "2-A.": "2a",
        "2b/3": "2b",
        "≥ 2b": "2b",
        "0": "0",
        "tici_3": "3",
    }
    invalid = dict.fromkeys(["2", "II", "III", "3.0", "TICI 1"])
    assert cleaned(spark, "tici", valid | invalid) == valid | invalid


def test_clears_ivt_details_only_when_ivt_not_given(spark):
    schema = "ivt_given string, onset_to_ivt_min string, ivt_different_hospital string"
    raw_df = literal_table(
        spark, [(ivt_given, "90", "North") for ivt_given in ("no", "yes", "?")], schema
    )
    assert clean(raw_df, Vocabulary()).collect() == [
        (0, None, "No finding"),
        (1, 90.0, "North"),
        (None, 90.0, "North"),
    ]


def test_extracts_year_only_from_valid_iso_dates(spark):
    years = {"2023-01-01": 2023, "2022-12-31 23:59:59": 2022, "2024-02-29": 2024}
    invalid = dict.fromkeys(
        ["2023-02-29", "05.01.2023", "2023-01", "2023", "on waking", None]
    )
    rows = with_split(
        literal_table(spark, [(text,) for text in years | invalid], "onset_date string")
    ).collect()
    assert {row.onset_date: row.onset_year for row in rows} == years | invalid
    assert {row.onset_date for row in rows if row.split == "test"} == {
        "2023-01-01",
        "2024-02-29",
    }


def test_counts_undated_entries_defaulting_to_train_split(spark):
    rows = [
        ("2023-02-30", 1.0),
        ("05.01.2024", None),
        ("05.01.2022", 2.0),
        ("120234", 7.0),
        (None, 0.0),
    ]
    entries_df = literal_table(
        spark, [*rows, ("2024-01-05", 1.0)], "onset_date string, mrs90 double"
    )
    expected = [
        ("missing", 1, 1),
        ("unreadable", 4, 2),
        ("unreadable_naming_test_year", 2, 1),
    ]
    assert undated_entries(entries_df).collect() == expected


def test_applies_registry_specific_yes_no_tokens(spark, tmp_path):
    token_map = {"Ja": True, "nein": False, "n": None}
    data_dir = write_tables(
        spark,
        tmp_path,
        yes_no_tokens=[
            {"token": token, "means_yes": means_yes}
            for token, means_yes in token_map.items()
        ],
        registry_raw=[
            {"smoking": value, "etiology": value}
            for value in ("JA", "Nein", "yes", "n")
        ],
    )
    cleaned_values = dict(
        clean_registry(spark, data_dir).select("etiology", "smoking").collect()
    )
    assert cleaned_values == {"JA": 1, "Nein": 0, "yes": 1, "n": None}
    assert [row.lost_text for row in coercion_losses(spark, data_dir).collect()] == [
        "n"
    ]
