"""Split date ranges into phases. A plan is one row: `plan_id`, `start_at`, `end_at` and its `phases`.

Phase boundaries are computed per row as microsecond offsets from the plan's start, so they are independent of
the time zone and need no shuffle.
"""

from pyspark.sql import DataFrame

from ridgeway.functions.arrays import cumulative_sums
from ridgeway.functions.sql import pushdown_barrier, named_exprs, first_match

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
_MICROS_PER_WEEK = 7 * _MICROS_PER_DAY
# Overlaps and overruns of up to a second come from inexact fractions and are ignored.
_GRACE_MICROS = _MICROS_PER_SECOND
_REFERENCE_MONDAY = "1970-01-05"


def plan_rejection_reason(weighted: bool) -> str:
    """Return SQL for the reason a plan cannot be scheduled, or null. Fractions are checked only if `weighted`."""
    rules = {
        "missing_start": "start_at IS NULL",
        "missing_end": "end_at IS NULL",
        "reversed_range": "end_at < start_at",
        "no_phases": "coalesce(array_size(phases), 0) = 0",
    }
    if weighted:
        rules["bad_fraction"] = (
            "exists(phases.fraction, f -> (f >= 0 AND f <= 1) IS NOT TRUE)"
        )
    return first_match(rules)


def split_into_equal_periods(plans: DataFrame) -> DataFrame:
    """Split each plan's whole days evenly across its phases, with boundaries at whole-day offsets."""
    valid_plans = _filter_valid_plans(plans, weighted=False).selectExpr(
        "*", "size(phases) AS n"
    )
    phases = valid_plans.selectExpr(
        "* EXCEPT (phases)", "posexplode(phases.task) AS (seq, task)"
    )
    return phases.selectExpr(
        *("plan_id", "seq", "task"),
        f"{_timestamp_at_offset(f'seq * days div n * {_MICROS_PER_DAY}')} AS phase_start",
        f"{_timestamp_at_offset(f'(seq + 1) * days div n * {_MICROS_PER_DAY}')} AS phase_end",
    )


def build_weighted_schedule(plans: DataFrame, normalize: bool = False) -> DataFrame:
    """Schedule the phases consecutively, each lasting its fraction of the plan's whole days.

    Fractions are used as given, so a plan may end early or late, unless `normalize` scales them to sum to 1.
    """
    phases = _with_phase_offsets(plans, normalize).selectExpr(
        "plan_id",
        "start_at",
        "posexplode(arrays_zip(phases, lengths, ends)) AS (seq, phase)",
    )
    return phases.selectExpr(
        *("plan_id", "seq", "phase.phases.task AS task"),
        f"{_timestamp_at_offset('phase.ends - phase.lengths')} AS phase_start",
        f"{_timestamp_at_offset('phase.ends')} AS phase_end",
    )


def find_schedule_overruns(plans: DataFrame) -> DataFrame:
    """Return plans whose weighted phases end after `end_at`, with the overrun in days and the first late phase."""
    late_count = f"size(filter(ends, phase_end -> phase_end > span + {_GRACE_MICROS}))"
    return (
        _with_phase_offsets(plans)
        .where(f"element_at(ends, -1) > span + {_GRACE_MICROS}")
        .selectExpr("*", f"{late_count} AS late_phases")
        .selectExpr(
            "plan_id",
            f"{_timestamp_at_offset('element_at(ends, -1)')} AS scheduled_end",
            f"(element_at(ends, -1) - span) / {_MICROS_PER_DAY} AS overrun_days",
            "size(ends) - late_phases AS first_late_seq",
            "late_phases",
        )
    )


def aggregate_weekly_load(plans: DataFrame) -> DataFrame:
    """Aggregate weighted schedules by calendar week into active phase count, plan count and total days of work."""
    start_micros = _micros_between(f"TIMESTAMP_NTZ '{_REFERENCE_MONDAY}'", "start_at")
    intervals = "zip_with(lengths, ends, (length, stop) -> (start + stop - length AS opens, start + stop AS closes))"
    first_week, last_week = (
        f"s.{bound} - pmod(s.{bound}, {_MICROS_PER_WEEK})"
        for bound in ("opens", "closes")
    )
    overlap = f"(monday AS monday, least(s.closes, monday + {_MICROS_PER_WEEK}) - greatest(s.opens, monday) AS overlap)"
    overlaps = f"flatten(transform({intervals}, s -> transform(sequence({first_week}, {last_week}, {_MICROS_PER_WEEK}), monday -> {overlap})))"
    scheduled = _with_phase_offsets(plans).selectExpr("*", f"{start_micros} AS start")
    scheduled = scheduled.selectExpr(
        f"filter({overlaps}, share -> share.overlap > {_GRACE_MICROS}) AS shares"
    )
    # Each plan's `shares` are in time order, so counting its first entry per week avoids a distinct count of plans.
    phase_weeks = scheduled.selectExpr(
        "shares", "posexplode_outer(shares) AS (at, share)"
    ).selectExpr(
        "share.*", "NOT (get(shares, at - 1).monday <=> share.monday) AS opens_week"
    )
    weekly_totals = (
        phase_weeks.where("monday IS NOT NULL")
        .groupBy("monday")
        .agg(
            *named_exprs(
                n_phases="count(*)",
                n_plans="count_if(opens_week)",
                work_days=f"sum(overlap / {_MICROS_PER_DAY})",
            )
        )
    )
    return weekly_totals.selectExpr(
        f"date_add(DATE '{_REFERENCE_MONDAY}', int(monday div {_MICROS_PER_DAY})) AS week_start",
        "* EXCEPT (monday)",
    )


def _filter_valid_plans(plans: DataFrame, weighted: bool) -> DataFrame:
    valid_plans = plans.where(f"{plan_rejection_reason(weighted)} IS NULL")
    return valid_plans.selectExpr(
        "*",
        f"{_micros_between('start_at', 'end_at')} AS span",
        f"span div {_MICROS_PER_DAY} AS days",
    )


def _with_phase_offsets(plans: DataFrame, normalize: bool = False) -> DataFrame:
    """Add `lengths` and `ends` arrays to valid plans. With `normalize`, round the ends so errors don't accumulate."""
    valid_plans = _filter_valid_plans(plans, weighted=True)
    if not normalize:
        lengths_expr = f"transform(phases.fraction, f -> bigint(rint(f * (days * {_MICROS_PER_DAY})))) AS lengths"
        return valid_plans.selectExpr("*", lengths_expr).selectExpr(
            "*", pushdown_barrier(f"{cumulative_sums('lengths')} AS ends")
        )
    # Sort because floating-point rounding can leave prefix sums from recursive doubling slightly out of order.
    sums_expr = pushdown_barrier(
        f"sort_array({cumulative_sums('phases.fraction')}) AS sums"
    )
    end_expr = f"bigint(rint(coalesce(try_divide(so_far, element_at(sums, -1)), 0) * (days * {_MICROS_PER_DAY})))"
    with_ends = valid_plans.selectExpr("*", sums_expr).selectExpr(
        "*", pushdown_barrier(f"transform(sums, so_far -> {end_expr}) AS ends")
    )
    return with_ends.selectExpr(
        "*",
        "transform(ends, (stop, at) -> stop - coalesce(get(ends, at - 1), 0)) AS lengths",
    )


def _micros_between(start: str, end: str) -> str:
    """Return SQL for the microseconds from `start` to `end`.

    Unlike `timestampdiff`, subtraction does not convert TIMESTAMP_NTZ values to the session time zone.
    """
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"


def _timestamp_at_offset(micros: str) -> str:
    return f"(start_at + ({micros}) * INTERVAL '0.000001' SECOND)"
