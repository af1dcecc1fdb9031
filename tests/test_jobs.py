"""Tests for CLI jobs: CSV input, quarantine tables, side outputs and resuming failed runs."""

import csv
import gzip
import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from ridgeway.plans import advertising_sql, economy_sql, passengers_sql
from ridgeway.runtime.files import Folder
from ridgeway.sources import tables
from ridgeway.streaming.economy import EconomyFigures
from tests import awkward_tables
from tests.support import as_dicts, assert_rows_equal, group_rows, run_sql

INVALID_RANGE_COUNTS = {
    "missing_start": 1,
    "missing_end": 1,
    "reversed_range": 1,
    "no_phases": 1,
}
INVALID_START_COUNTS = {"no_cells": 3, "missing_start": 1, "start_is_no_cell": 2}


@pytest.fixture
def map_options(awkward_folder):
    towns = tables.TOWNS.path(awkward_folder)
    road_lists = tables.ROAD_LISTS.path(awkward_folder)
    return ["--towns", towns, "--road-lists", road_lists]


@pytest.fixture
def requests(awkward_folder):
    return tables.ROUTE_REQUESTS.path(awkward_folder)


def write_csv(path, header, rows, quoting=csv.QUOTE_MINIMAL):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="") as file:
        csv.writer(file, quoting=quoting).writerows([header, *rows])
    return path


def write_deliveries(folder, deliveries):
    for file_id, area_id, issued_at, text in deliveries:
        path = folder / str(area_id) / f"{file_id}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((text or "").encode())
        os.utime(path, (issued_at.timestamp(),) * 2)
    return folder


def count_reasons(rows):
    return Counter(row["reason"] for row in rows)


def group_by_file(records):
    """Return sorted records grouped by file, with file IDs zeroed so that comparisons ignore them."""
    return sorted(
        sorted(str(row | {"file_id": 0}) for row in rows)
        for rows in group_rows(records, "file_id").values()
    )


def test_scan_deliveries_from_csv_matches_table_scan(run, awkward_folder, tmp_path):
    input_dir = write_deliveries(tmp_path / "in", awkward_tables.economy_files())
    read = run("scan-deliveries", "--format", "csv", "--input", input_dir)
    assert group_by_file(read("records")) == group_by_file(
        as_dicts(run_sql(awkward_folder, economy_sql.CSV_SCAN))
    )
    assert count_reasons(read("quarantine")) == {
        "wrong_field_count": 3,
        "broken_quoting": 3,
        "broken_header": 1,
    }
    assert (3, '"1991",1,2,3') in [
        (row["line_no"], row["line"]) for row in read("quarantine")
    ]


def test_stale_and_duplicate_deliveries_do_not_overwrite_figures(
    spark, run, awkward_folder, tmp_path
):
    newest_first = sorted(
        awkward_tables.economy_files(), key=lambda file: file[2], reverse=True
    )
    for batch in (newest_first[:1], newest_first[1:], []):
        run(
            "merge-deliveries",
            "--format",
            "csv",
            "--input",
            write_deliveries(tmp_path / "in", batch),
        )
    job = EconomyFigures(spark, str(tmp_path / "out"))
    figures_df = job.read(job.FIGURES).drop("issued_at", "file_id", "line_no")
    assert_rows_equal(figures_df, run_sql(awkward_folder, economy_sql.ECONOMY_UPSERT))
    assert count_reasons(as_dicts(job.read(job.QUARANTINE)))["bad_key"] == 4


def test_merge_accepts_same_file_name_across_areas_and_versions(spark, run, tmp_path):
    def merge(*deliveries):
        files = [
            (2024, area, datetime(2024, month, 1), f'"",GNP\n1990,{gnp}')
            for area, month, gnp in deliveries
        ]
        run(
            "merge-deliveries",
            "--format",
            "csv",
            "--input",
            write_deliveries(tmp_path / "in", files),
        )
        return job.read(job.FIGURES).select("area_id", "gnp", "versions")

    job = EconomyFigures(spark, str(tmp_path / "out"))
    assert_rows_equal(merge((1, 1, 5), (2, 1, 5)), [(1, 5.0, 1), (2, 5.0, 1)])
    assert_rows_equal(
        merge((3, 1, 5), (1, 2, 999)), [(1, 999.0, 2), (2, 5.0, 1), (3, 5.0, 1)]
    )


def test_every_input_file_is_read_or_quarantined(run, tmp_path):
    content = b'"",GNP\n1990,5'
    for name in (
        "1/2024.csv",
        "2/2024.csv",
        "2/loud.CSV",
        "2/packed.csv.gz",
        "2/notes.txt",
    ):
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    read = run("scan-deliveries", "--format", "csv", "--input", tmp_path / "in")
    assert (
        len(
            {
                (row["file_id"], row["line_no"])
                for row in read("records")
                if row["gnp"] == 5
            }
        )
        == 4
    )
    assert [(row["line"], row["reason"]) for row in read("quarantine")] == [
        ("/2/notes.txt", "not_a_csv_file")
    ]


def test_simple_regression_writes_model_summary(run, awkward_folder):
    read = run(
        "simple-regression",
        "--input",
        tables.ECONOMY_FILES.path(awkward_folder),
        "--points",
        5,
    )
    line, (fit_stats,), (residual_stats,) = (
        read("fitted_line"),
        read("fit_statistics"),
        read("residual_statistics"),
    )
    slope = next(row for row in read("coefficient_tests") if row["term"] == "employed")
    assert len(line) == 5 and line[0]["n"] == fit_stats["n"] == residual_stats["n"]
    assert (slope["t_value"] ** 2, slope["p_value"]) == pytest.approx(
        (fit_stats["f_value"], fit_stats["f_p_value"])
    )
    assert fit_stats["r2"] == pytest.approx(line[0]["corr"] ** 2)
    assert "Durbin-Watson" in read("summary")[0]["summary"]
    assert {"missing_gnp", "missing_employed", "broken_quoting"} <= count_reasons(
        read("quarantine")
    ).keys()


def test_csv_columns_are_mapped_by_header_and_invalid_lines_are_quarantined(
    run, awkward_folder, tmp_path
):
    results = awkward_tables.ad_results()
    rows = [
        (key, sales, radio, tv, "a, note")
        for key, _, tv, radio, _, sales, *_ in results
    ]
    # Synthetic invalid rows.
    invalid_rows = [
        (1, 2, 3, 4),
        (1, 2, 3, 4, 5, 6),
        (1, 2, 3, "many", ""),
        (1, "NA", 3, 4, ""),
    ]
    write_csv(
        tmp_path / "in" / "a.csv",
        ["", "Sales", "Radio", "TV", "Notes"],
        rows[:99] + invalid_rows,
    )
    write_csv(
        tmp_path / "in" / "b.csv",
        ["", "Sales", "Radio", "TV", "Notes"],
        rows[99:],
        csv.QUOTE_ALL,
    )
    command = [
        "multiple-regression",
        "--format",
        "csv",
        "--input",
        tmp_path / "in",
        "--header",
        "result_id=",
    ]
    with pytest.raises(
        ValueError, match="lacks required columns of ad_results: units_sold"
    ):
        run(*command)
    read = run(*command, "--header", "units_sold=Sales")
    assert_rows_equal(
        read("fitted_plane"),
        run_sql(awkward_folder, advertising_sql.MULTIPLE_REGRESSION_JOB),
    )
    assert {
        row["raw_line"]: row["reason"] for row in read("quarantine") if row["raw_line"]
    } == {
        "1,2,3,4": "malformed_line",
        "1,2,3,4,5,6": "malformed_line",
        "1,2,3,many,": "unreadable_tv",
    }
    assert len(read("quarantine")) + read("fit_statistics")[0]["n"] == len(rows) + len(
        invalid_rows
    )


def test_rejects_table_missing_required_columns(run, awkward_folder):
    with pytest.raises(ValueError, match="lacks required columns"):
        run("multiple-regression", "--input", tables.XY_POINTS.path(awkward_folder))


def test_csv_with_only_x_and_y_is_treated_as_single_series(run, tmp_path):
    input_path = write_csv(
        tmp_path / "points.csv", ["x", "y"], [(10, 30), (10, 50), (3, None)]
    )
    read = run(
        "gradient-descent",
        "--format",
        "csv",
        "--input",
        input_path,
        "--rate",
        0.03,
        "--tolerance",
        0.5,
    )
    assert_rows_equal(read("models"), [(None, 2, 10.0, 1850.0, 0, "diverged")])
    assert_rows_equal(read("steps"), [(None, 0, 1.0, 500.0), (None, 1, 10.0, 1850.0)])
    assert read("diverged")[0]["rate_limit"] == pytest.approx(0.02)
    assert count_reasons(read("quarantine")) == {"missing_y": 1}


def test_every_csv_passenger_is_prepared_or_quarantined(run, awkward_folder, tmp_path):
    rows = awkward_tables.passengers()
    filled_rows = [
        tuple("none" if value == "" else value for value in row) for row in rows
    ]
    input_path = write_csv(
        tmp_path / "passengers.csv", list(tables.PASSENGERS.columns), filled_rows
    )
    read = run("prepare-passengers", "--format", "csv", "--input", input_path)
    assert_rows_equal(
        read("design_matrix"),
        run_sql(awkward_folder, passengers_sql.PASSENGER_DESIGN_MATRIX),
    )
    reason_counts = count_reasons(read("quarantine"))
    assert len(read("design_matrix")) + reason_counts.total() == len(
        {row[0] for row in rows}
    )
    assert {
        "missing_cabin",
        "bad_label",
        "unlisted_sex",
        "unlisted_embarked",
    } <= reason_counts.keys()


def test_classifier_is_evaluated_on_test_split(run, awkward_folder):
    read = run(
        "survival-classifier",
        "--input",
        tables.PASSENGERS.path(awkward_folder),
        "--test-share",
        0.5,
    )
    test_rows = [row for row in read("predictions") if row["side"] == "test"]
    confusion = Counter((row["survived"], row["predicted"]) for row in test_rows)
    assert_rows_equal(
        read("confusion_matrix"), [(*cell, n) for cell, n in confusion.items()]
    )
    assert read("accuracy")[0]["accuracy"] == pytest.approx(
        (confusion[0, 0] + confusion[1, 1]) / len(test_rows)
    )
    _, fpr, tpr = zip(
        *sorted((row["point"], row["fpr"], row["tpr"]) for row in read("roc_curve"))
    )
    assert read("roc_area")[0]["auc"] == pytest.approx(np.trapezoid(tpr, fpr))
    assert read("fit_statistics")[0]["n"] == len(read("predictions")) // 2
    assert len(read("coefficient_tests")) == 8


def test_road_map_keeps_isolated_towns_and_quarantines_invalid_roads(run, map_options):
    read = run("build-road-map", *map_options)
    assert {"town": "Hermit", "x": 500, "y": 500} in read("towns")
    assert count_reasons(read("quarantine")) == {
        "unknown_src": 2,
        "unknown_dst": 3,
        "loop": 1,
        "bad_distance": 3,
    }


def test_overlay_counts_match_route_legs(run, requests, map_options):
    read = run("overlay-routes", "--requests", requests, *map_options)
    legs = read("legs")
    n_routes = len({leg["request_id"] for leg in legs})
    assert sum(road["routes"] for road in read("roads")) == len(legs)
    assert sum(town["routes"] for town in read("towns")) == len(legs) + n_routes


def test_failed_job_resumes_without_rewriting_completed_tables(
    run, requests, map_options, tmp_path, monkeypatch
):
    command = ["compare-routes", "--requests", requests, *map_options]
    original_publish = Folder.publish

    def fail_on_annealed_routes(folder, staging, name):
        if name == "routes_annealed":
            raise OSError("stopped for the test")
        original_publish(folder, staging, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish", fail_on_annealed_routes)
        run(*command)
    completed_files = set(tmp_path.glob("out/routes_*/*.parquet"))
    assert {path.parent.name for path in completed_files} == {
        "routes_greedy",
        "routes_shortest",
        "routes_hill",
    }

    read = run(*command)
    assert completed_files < set(tmp_path.glob("out/routes_*/*.parquet"))
    request_ids = sorted({row[0] for row in awkward_tables.route_requests()})
    assert sorted(row["request_id"] for row in read("comparison")) == request_ids
    assert len(read("routes_*")) == 4 * (len(request_ids) - len(read("quarantine")))
    assert_rows_equal(
        read("towns"),
        [(row[0], n) for n, row in enumerate(sorted(awkward_tables.towns()), 1)],
    )

    paths_before_rerun = set(tmp_path.rglob("*"))
    run(*command)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_rejects_output_folder_reuse_when_inputs_or_parameters_change(run, tmp_path):
    input_path = write_csv(tmp_path / "in" / "a.csv", ["x", "y"], [(1, 2)])
    command = ["gradient-descent", "--format", "csv", "--input", tmp_path / "in"]
    run(*command)
    with pytest.raises(FileExistsError, match="new output folder"):
        run(*command, "--rate", 0.5)
    write_csv(input_path, ["x", "y"], [(1, 2), (3, 4)])
    with pytest.raises(FileExistsError, match="new output folder"):
        run(*command)


@pytest.mark.parametrize(
    ("command", "table", "expected"),
    [
        (
            "plan-tours --tours",
            tables.TOURS,
            {"missing_coordinates": 2, "no_places": 2},
        ),
        ("search-peaks --grids", tables.HEIGHT_GRIDS, INVALID_START_COUNTS),
        ("even-schedule --plans", tables.WORK_PLANS, INVALID_RANGE_COUNTS),
        (
            "weighted-schedule --normalize --plans",
            tables.WORK_PLANS,
            INVALID_RANGE_COUNTS | {"bad_fraction": 4},
        ),
    ],
)
def test_quarantine_reasons(run, awkward_folder, command, table, expected):
    assert (
        count_reasons(run(*command.split(), table.path(awkward_folder))("quarantine"))
        == expected
    )


def test_query_command_saves_result_and_rejects_unknown_name(run, awkward_folder):
    with pytest.raises(ValueError, match="no query named nonsense"):
        run("query", "--name", "nonsense", "--tables", awkward_folder)
    read = run("query", "--name", "column_ranges", "--tables", awkward_folder)
    assert_rows_equal(
        read("column_ranges"), run_sql(awkward_folder, advertising_sql.COLUMN_RANGES)
    )


def test_stream_command_processes_available_input_and_stops(run, requests, map_options):
    read = run("stream-request-validation", "--input", requests, *map_options[:2])
    request_ids = {row[0] for row in awkward_tables.route_requests()}
    assert len(read("batch-*/accepted")) + len(read("batch-*/quarantine")) == len(
        request_ids
    )
