"""Test queries against hand-calculated results and invariants that hold for any input."""

from datetime import date, datetime, timedelta

import pytest

from ridgeway.plans import grids, requests, road_map, schedules, trips
from ridgeway.sources import tables
from tests.support import (
    as_dicts,
    assert_rows_equal,
    group_rows,
    read_rows,
    write_table,
)

START = datetime(2025, 6, 16)
END = datetime(2025, 8, 3)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    """Return a query runner over a small dataset with roads A-B (3), B-C (4), C-D (5) and A-C (9)."""
    data_dir = str(tmp_path_factory.mktemp("example"))
    later = START + timedelta(minutes=1)
    trip_paths = {1: "ABC", 2: "ABDC", 3: "BC", 4: "AB", 5: "ABAC", 6: ""}
    request_rows = [
        (7, 1, "A", " C", later),
        (8, 1, "a", "C", START),
        (9, 2, "A", "A", START),
        (10, 2, "A", "X", START),
    ]
    for table, rows in [
        (tables.TOWNS, [(name, n, 0, None) for n, name in enumerate("ABCD")]),
        (
            tables.ROAD_LISTS,
            [("A", {"B": 3, "C": 9, "Z": 1}, None), ("C", {"B": 4, "D": 5}, None)],
        ),
        (tables.ROUTE_REQUESTS, [(*request, later) for request in request_rows]),
        (
            tables.TRIPS,
            [
                *((n, 7, START, list(towns)) for n, towns in trip_paths.items()),
                (7, None, START, ["D"]),
            ],
        ),
        (tables.HEIGHT_GRIDS, [(1, 0, 0, [[5, 1, 2], [1, 0, 1], [3, 4, 7]])]),
        (
            tables.WORK_PLANS,
            [
                (
                    1,
                    START,
                    END,
                    [("task", fraction) for fraction in (0.15, 0.55, 0.25, 0.07, 0.03)],
                )
            ],
        ),
    ]:
        write_table(table, table.path(data_dir), rows)
    return lambda query: query(spark, data_dir)


@pytest.mark.parametrize(
    ("query", "ends"),
    [
        (schedules.even_schedule_job, ["06-25", "07-05", "07-14", "07-24", "08-03"]),
        (
            schedules.weighted_schedule_job,
            [
                "06-23 04:48",
                "07-19 14:24",
                "07-31 14:24",
                "08-03 23:02:24",
                "08-05 09:36",
            ],
        ),
    ],
)
def test_schedules_five_phases_over_48_days(example, query, ends):
    boundaries = [START, *(datetime.fromisoformat(f"2025-{end}") for end in ends)]
    assert_rows_equal(
        example(query).select("seq", "phase_start", "phase_end"),
        zip(range(5), boundaries, boundaries[1:]),
    )


def test_schedules_with_fractions_summing_to_105_percent(example):
    assert_rows_equal(
        example(schedules.schedule_overruns),
        [(1, datetime(2025, 8, 5, 9, 36), 2.4, 3, 2)],
    )
    weeks = enumerate(
        [(1, 7.0), (2, 7.0), (1, 7.0), (1, 7.0), (2, 7.0), (1, 7.0), (3, 7.0), (1, 1.4)]
    )
    expected = [
        (date(2025, 6, 16) + timedelta(weeks=n), phases, 1, days)
        for n, (phases, days) in weeks
    ]
    assert_rows_equal(example(schedules.weekly_phase_load), expected)
    scaled = [
        (seq, START + (END - START) * percent / 105)
        for seq, percent in enumerate([15, 70, 95, 102, 105])
    ]
    assert_rows_equal(
        example(schedules.normalized_schedule).select("seq", "phase_end"), scaled
    )


def test_normalized_schedules_span_whole_days_without_overrun(folder, result_of):
    plans = {plan["plan_id"]: plan for plan in read_rows(folder, "work_plans")}
    scheduled = group_rows(
        as_dicts(result_of(schedules.normalized_schedule).orderBy("seq")), "plan_id"
    )
    assert scheduled.keys() == {
        row["plan_id"] for row in as_dicts(result_of(schedules.weighted_schedule_job))
    }
    for plan, phases in (
        (plans[plan_id], phases) for plan_id, phases in scheduled.items()
    ):
        span = timedelta((plan["end_at"] - plan["start_at"]).days)
        fractions = [p["fraction"] for p in plan["phases"]]
        boundaries = [plan["start_at"], *(phase["phase_end"] for phase in phases)]
        assert [phase["phase_start"] for phase in phases] == boundaries[:-1]
        assert (
            max(boundaries)
            == plan["start_at"] + span * any(fractions)
            <= plan["end_at"]
        )
        for fraction, start, end in zip(fractions, boundaries, boundaries[1:]):
            assert abs(
                end - start - span * (fraction / (sum(fractions) or 1))
            ) <= timedelta(microseconds=2)


def test_route_legs_report_distance_and_cumulative_cost(example):
    legs_df = example(trips.route_legs).where("trip_id <= 2")
    assert_rows_equal(
        legs_df.select(
            "trip_id", "leg", "from_town", "to_town", "distance", "cost_so_far"
        ),
        [
            (1, 1, *"AB", 3, 3),
            (1, 2, *"BC", 4, 7),
            (2, 1, *"AB", 3, 3),
            (2, 2, *"BD", None, None),
            (2, 3, *"DC", 5, None),
        ],
    )


def test_trip_audit_assigns_each_verdict(example):
    verdicts = [
        "ok",
        "missing_road",
        "wrong_start",
        "wrong_end",
        "repeated_town",
        "empty",
        "no_request",
    ]
    assert_rows_equal(
        example(trips.trip_audit).select("trip_id", "verdict"), enumerate(verdicts, 1)
    )


def test_expand_frontier_lists_trip_extensions(example):
    expected = [
        (1, "D", 5, 12),
        (3, "A", 9, 13),
        (3, "D", 5, 9),
        (4, "C", 4, 7),
        (5, "D", 5, 20),
        (7, "C", 5, 5),
    ]
    assert_rows_equal(example(trips.expand_frontier), expected)


def test_vertex_list_includes_known_and_unknown_towns(example):
    expected = [
        ("A", 1, True, 2),
        ("B", 2, True, 2),
        ("C", 3, True, 3),
        ("D", 4, True, 1),
        ("Z", 5, False, 0),
    ]
    assert_rows_equal(example(road_map.vertex_list), expected)


def test_finds_local_peaks_in_grid(example):
    assert_rows_equal(
        example(grids.grid_local_peaks).select("i", "j", "height"),
        [(0, 0, 5), (0, 2, 2), (2, 2, 7)],
    )


def test_counts_rejected_requests_per_session(example):
    assert_rows_equal(
        example(requests.session_refusals),
        [(1, 2, 1, 0, 0, "ok"), (2, 2, 0, 1, 1, "unknown_goal")],
    )
