"""Tests that export parsing matches Python's csv module, using each file's own header."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest
from pyspark.errors import PySparkException

from cohortforge.cli import main
from cohortforge.clinical import REGISTRY_FIELDS
from cohortforge.plans.intake import (
    clean_export_files,
    header_rename_log,
    ingest_export_files,
)
from cohortforge.plans.sql import load_statement
from cohortforge.sources.tables import read_files
from tests.support import (
    assert_same_rows,
    collect_by_key,
    moment,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

COLUMN_MAP = {
    "Patient no.": "patient_id",
    "Age (years)": "age",
    "Gender": "sex",
    "BP, upper": "systolic_bp",
}

# Synthetic malformed and edge-case CSV files.
EDGE_CASE_FILES = [
    None,
    "",
    "\ufeff",
    "\r\n\n",
    "Gender,Age (years)",
    '\ufeff"BP, upper",Gender\r\n\r\n120,"a ""b"", c\r\nd"\r\n,""\n130\n1,2,3\n120,x',
    "\nAGE,Age (years), NIHSS \xa0 24h ,Onset-Date,Remark,Remark\n1,2,3,4,5,6\n1,2,3,4,5,6\n",
    'Gender\n""\n \n0.07"\n"\n\n"\n',
    "Gender,\n,\nx,\n",
    'Gender,Age (years)\n"' + 'long ""cell"",\n' * 20_000 + '",7\n',
]


def parse_csv_records(text):
    csv.field_size_limit(2**30)
    return [
        record
        for record in csv.reader(
            io.StringIO((text or "").removeprefix("\ufeff"), newline="")
        )
        if record
    ]


def final_names(headers, column_map):
    return [
        re.sub(r"\s+|-", "_", column_map.get(header, header).strip().lower())
        for header in headers
    ]


def reference_parse_exports(data_dir):
    column_map = {
        row["raw_header"]: row["field_name"]
        for row in read_stored_rows(data_dir, "column_map")
    }
    valid, malformed = [], []
    for file in read_stored_rows(data_dir, "export_files"):
        headers, *records = parse_csv_records(file["csv_text"]) or [[]]
        names = final_names(headers, column_map)
        for record_no, values in enumerate(records, start=1):
            key = {"file_id": file["file_id"], "record_no": record_no}
            if len(values) == len(names):
                first_value_by_name = dict(reversed(list(zip(names, values))))
                valid.append(
                    key
                    | {
                        field: first_value_by_name.get(field) or None
                        for field in REGISTRY_FIELDS
                    }
                )
            else:
                malformed.append(key)
    return valid, malformed


def random_file(rng):
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(rng.sample(list(COLUMN_MAP), 3))
    for _ in range(30):
        values = [
            "".join(rng.choices('a,"\r\n é\\', k=rng.randrange(5))) for _ in range(4)
        ]
        writer.writerow(values[: rng.choice([2, 3, 3, 3, 4])])
    return buffer.getvalue()


@pytest.fixture(scope="module", params=["sample", "odd"])
def exports_dir(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    csv_texts = [
        *EDGE_CASE_FILES,
        *(random_file(random.Random(seed)) for seed in range(10)),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("exports"),
        column_map=[
            {"raw_header": header, "field_name": field}
            for header, field in COLUMN_MAP.items()
        ],
        export_files=[
            {
                "file_id": index - 3,
                "centre_id": 1,
                "exported_at": moment("2024-01-01"),
                "csv_text": text,
            }
            for index, text in enumerate(csv_texts)
        ],
    )


def test_ingests_valid_records_and_quarantines_malformed_records(
    spark, exports_dir, store
):
    valid, malformed = reference_parse_exports(exports_dir)
    assert_same_rows(
        collect_rows(ingest_export_files(spark, exports_dir, store)), valid
    )
    quarantine_df = store.read("export_records").filter("quarantined = 'true'")
    assert malformed and quarantine_df.filter("broken_text IS NULL").isEmpty()
    assert_same_rows(
        collect_rows(quarantine_df.select("file_id", "record_no")), malformed
    )


def test_export_cleaning_matches_registry_cleaning(spark, exports_dir, tmp_path, store):
    valid, malformed = reference_parse_exports(exports_dir)
    entries = [
        {name: record[name] for name in REGISTRY_FIELDS[1:]} | {"entry_id": n}
        for n, record in enumerate(valid)
    ]
    entries_dir = write_tables(
        spark,
        tmp_path,
        registry_raw=entries,
        value_map=read_stored_rows(exports_dir, "value_map"),
    )
    cleaned = collect_by_key(
        clean_export_files(spark, exports_dir, store), "file_id", "record_no"
    )
    assert store.read("export_records").filter("quarantined = 'true'").count() == len(
        malformed
    )
    assert len(cleaned) == len(valid)
    for expected in run_sql(entries_dir, load_statement("clean_registry")).to_pylist():
        record = valid[expected["entry_id"]]
        raw_patient_id = (record["patient_id"] or "").strip()
        expected["patient_id"] = (
            int(raw_patient_id) if raw_patient_id.isdigit() else None
        )
        actual = cleaned[record["file_id"], record["record_no"]]
        assert [actual[name] for name in REGISTRY_FIELDS] == [
            expected[name] for name in REGISTRY_FIELDS
        ]


def test_converts_export_directory_to_raw_entries(spark, tmp_path, store):
    maps_dir = write_tables(
        spark,
        tmp_path / "maps",
        column_map=[{"raw_header": "No.", "field_name": "patient_id"}],
    )
    (input_dir := tmp_path / "exports").mkdir()
    # Synthetic patient records.
    (input_dir / "7-2.csv").write_text("No.,Age\n 15 ,70\nbroken\nunknown,81\n")
    main(
        [
            "convert",
            str(input_dir),
            str(tmp_path / "entries"),
            "--data",
            maps_dir,
            "--out",
            store.root,
        ]
    )
    entries_df = read_files(spark, str(tmp_path / "entries"), "registry_raw")
    assert sorted(
        entries_df.select("entry_id", "centre_id", "patient_id", "age").collect()
    ) == [
        (2 * 2**32 + 1, 7, 15, "70"),
        (2 * 2**32 + 3, 7, None, "81"),
    ]
    assert [
        row.broken_text
        for row in store.read("export_records").collect()
        if row.broken_text
    ] == ["broken"]
    (input_dir / "notes.csv").write_text("Age\n50\n")
    with pytest.raises(
        PySparkException, match="No id can be read from the name of .*notes.csv"
    ):
        main(
            [
                "convert",
                str(input_dir),
                str(tmp_path / "again"),
                "--data",
                maps_dir,
                "--out",
                store.root,
            ]
        )


def test_header_rename_log_matches_reference(spark, exports_dir):
    column_map = {
        row["raw_header"]: row["field_name"]
        for row in read_stored_rows(exports_dir, "column_map")
    }
    expected = {}
    for file in read_stored_rows(exports_dir, "export_files"):
        headers = (parse_csv_records(file["csv_text"]) or [[]])[0]
        expected[file["file_id"]] = {
            "file_id": file["file_id"],
            "n_columns": len(headers),
            "renamed_count": len(column_map.keys() & headers),
            "unmapped_headers": [
                header for header in headers if header not in column_map
            ],
            "missing_expected": sorted(
                set(column_map.values())
                - {column_map.get(name, name) for name in headers}
            ),
            "final_names": final_names(headers, column_map),
        }
    assert collect_by_key(header_rename_log(spark, exports_dir), "file_id") == expected
