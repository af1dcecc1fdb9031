"""Clean user-entered route requests and match them to the towns of a map."""

from pyspark.sql import DataFrame

from ridgeway.functions.numeric import exact_squared_distance, straight_line
from ridgeway.functions.sql import named_exprs, first_match, literal
from ridgeway.functions.text import strip, title_case
from ridgeway.operators.combine import join_per_group
from ridgeway.operators.ordering import assign_range_slices
from ridgeway.operators.roads import join_town_attributes

ENDS = ("origin", "goal")

_REJECTION_RULES = {
    "unknown_origin": "origin_x IS NULL",
    "unknown_goal": "goal_x IS NULL",
    "same_endpoints": "origin = goal",
}


def strip_names(requests: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from `origin` and `goal`."""
    return requests.selectExpr(
        *(
            f"{strip(name)} AS {name}" if name in ENDS else name
            for name in requests.columns
        )
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct `request_id`, `origin` and `goal` rows after trimming the names."""
    return strip_names(requests.select("request_id", *ENDS)).distinct()


def title_case_names(requests: DataFrame) -> DataFrame:
    return requests.withColumns({endpoint: title_case(endpoint) for endpoint in ENDS})


def normalize_names(requests: DataFrame, towns: DataFrame) -> DataFrame:
    """Title-case both names and add `origin_known` and `goal_known`, which flag whether the results are in `towns`."""
    joined = join_town_attributes(title_case_names(requests), towns, *ENDS, how="left")
    return joined.selectExpr(
        *requests.columns,
        *(f"{endpoint}_x IS NOT NULL AS {endpoint}_known" for endpoint in ENDS),
    )


def validate(requests: DataFrame, towns: DataFrame) -> DataFrame:
    """Add `status`: 'ok', or the first matching rejection reason."""
    status = first_match(_REJECTION_RULES, otherwise="ok")
    return join_town_attributes(requests, towns, *ENDS, how="left").selectExpr(
        *requests.columns, f"{status} AS status"
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where("status = 'ok'").drop("status")


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.where("status != 'ok'").withColumnRenamed("status", "reason")


def summarize_sessions(validated: DataFrame) -> DataFrame:
    """Return the request count, rejection counts by reason and latest request status for each `session_id`."""
    rejection_counts = {
        reason: f"count_if(status = {literal(reason)})" for reason in _REJECTION_RULES
    }
    last_status = "max(struct(asked_at, request_id, status)).status"
    return validated.groupBy("session_id").agg(
        *named_exprs(requests="count(*)", **rejection_counts, last_status=last_status)
    )


def build_journey_legs(requests: DataFrame) -> DataFrame:
    """Convert each session's requests to legs from `src` to `dst`, numbered chronologically from 1 in `seq`.

    A leg's `kind` is 'request', or 'transfer' if it connects one request's goal to the next request's origin.
    """
    ordered = assign_range_slices(requests, ["asked_at", "request_id"], ["session_id"])
    legs = (
        ordered.with_running_sums(number="1")
        .with_next("origin")
        .rows.selectExpr(
            "session_id",
            """stack(2, int(2 * number - 1), 'request', origin, goal, int(2 * number), 'transfer', goal, next_origin)
           AS (seq, kind, src, dst)""",
        )
    )
    return legs.where("dst IS NOT NULL")


def with_straight_line_distance(requests: DataFrame, towns: DataFrame) -> DataFrame:
    """Add the `straight_line` distance from origin to goal, dropping requests with an unknown town."""
    distance = straight_line("origin_x", "origin_y", "goal_x", "goal_y")
    return join_town_attributes(requests, towns, *ENDS).selectExpr(
        *requests.columns, f"{distance} AS straight_line"
    )


def find_best_candidates(
    requests: DataFrame, towns: DataFrame, edges: DataFrame, k: int = 1
) -> DataFrame:
    """Return the `k` neighbours of each request's origin that are closest to its goal, breaking ties by name.

    `edges` holds the roads in both directions. Each distinct origin-goal pair is expanded once, and Spark keeps
    only each task's top `k` per pair before the shuffle.
    """
    endpoint_pairs = join_town_attributes(
        requests.where("origin != goal").select(*ENDS).distinct(), towns, "goal"
    )
    coord_cols = ("dst_x", "dst_y", "goal_x", "goal_y")
    candidates = endpoint_pairs.join(
        edges.withColumnRenamed("src", "origin"), "origin"
    ).selectExpr(
        *(*ENDS, "dst AS next_town", "distance AS road_distance"),
        f"{straight_line(*coord_cols)} AS score",
        f"{exact_squared_distance(*coord_cols)} AS squared",
        f"squared < {exact_squared_distance('src_x', 'src_y', 'goal_x', 'goal_y')} AS improves",
    )
    rank_expr = "row_number() OVER (PARTITION BY origin, goal ORDER BY squared, next_town) AS rank"
    top_k = candidates.selectExpr("*", rank_expr).where(f"rank <= {k}")
    degrees = (
        edges.selectExpr("src AS origin")
        .groupBy("origin")
        .agg(*named_exprs(n_candidates="int(count(*))"))
    )
    return requests.join(join_per_group(top_k, degrees, ["origin"]), list(ENDS)).select(
        "request_id",
        "rank",
        "n_candidates",
        "next_town",
        "score",
        "road_distance",
        "improves",
    )
