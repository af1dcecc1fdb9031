"""DuckDB SQL equivalents of the `ridgeway.plans.schedules` queries."""

_PHASES_CTE = """
listed AS (
    SELECT plan_id, start_at, end_at, (epoch_us(end_at) - epoch_us(start_at)) // 86400000000 AS days,
           len(phases) AS n, (generate_subscripts(phases, 1) - 1)::INT AS seq, unnest(phases) AS phase
    FROM work_plans WHERE end_at >= start_at)"""

_WEIGHTED_PHASES_CTE = _PHASES_CTE + """,
sound AS (
    SELECT * FROM listed
    QUALIFY count(*) FILTER (phase.fraction BETWEEN 0 AND 1) OVER (PARTITION BY plan_id) = n),
timed AS (SELECT *, round(phase.fraction * (days * 86400000000))::BIGINT AS micros FROM sound),
laid_out AS (
    SELECT plan_id, seq, phase.task AS task, end_at,
           start_at + to_microseconds((sum(micros) OVER (PARTITION BY plan_id ORDER BY seq))::BIGINT) AS phase_end,
           phase_end - to_microseconds(micros) AS phase_start
    FROM timed)"""

EVEN_SCHEDULE_JOB = f"""
WITH {_PHASES_CTE}
SELECT plan_id, seq, phase.task AS task, start_at + to_days((seq * days // n)::INT) AS phase_start,
       start_at + to_days(((seq + 1) * days // n)::INT) AS phase_end
FROM listed"""

WEIGHTED_SCHEDULE_JOB = f"WITH {_WEIGHTED_PHASES_CTE} SELECT plan_id, seq, task, phase_start, phase_end FROM laid_out"

SCHEDULE_OVERRUNS = f"""
WITH {_WEIGHTED_PHASES_CTE}
SELECT plan_id, max(phase_end) AS scheduled_end,
       (epoch_us(scheduled_end) - epoch_us(end_at)) / 86400000000 AS overrun_days,
       min(seq) AS first_late_seq, count(*)::INT AS late_phases
FROM laid_out WHERE phase_end > end_at + INTERVAL 1 SECOND GROUP BY plan_id, end_at"""

WEEKLY_PHASE_LOAD = f"""
WITH {_WEIGHTED_PHASES_CTE},
weeks AS (
    SELECT *, unnest(generate_series(date_trunc('week', phase_start), phase_end, INTERVAL 7 DAY)) AS monday
    FROM laid_out),
shares AS (
    SELECT plan_id, monday,
           epoch_us(least(phase_end, monday + INTERVAL 7 DAY)) - epoch_us(greatest(phase_start, monday)) AS micros
    FROM weeks)
SELECT monday::DATE AS week_start, count(*) AS n_phases, count(DISTINCT plan_id) AS n_plans,
       sum(micros) / 86400000000 AS work_days
FROM shares WHERE micros > 1000000 GROUP BY monday"""
