"""Resolve parent pointers to their roots by pointer jumping, using O(log depth) joins."""

from pyspark.sql import DataFrame

from ridgeway.operators.combine import union_by_name
from ridgeway.runtime.scratch import write_snapshot

# Number of joins between snapshots. Three jumps against the same table quadruple the distance each pointer covers.
_POINTER_JUMPS = 3


def trace_to_roots(
    pointers: DataFrame, node_col: str, parent_col: str, with_paths: bool = True
) -> DataFrame:
    """Return each node's `status` and, if it is 'ok', its `root`, `depth` and `path` from the root.

    A null parent marks a root. Nodes whose parent chain reaches an unknown node are 'dangling'. Nodes that are
    part of a cycle or lead into one get the status 'cycle'.
    """
    initial = pointers.selectExpr(
        f"{node_col} AS node",
        f"IF({parent_col} IS NULL, 'ok', 'open') AS status",
        f"coalesce({parent_col}, {node_col}) AS top",
        f"int({parent_col} IS NOT NULL) AS depth",
        f"IF({with_paths} AND {parent_col} IS NOT NULL, array({node_col}), array()) AS below_top",
    )
    resolved = [initial.where("status != 'open'")]
    unresolved = initial.where("status = 'open'")
    all_nodes = initial
    while True:
        for _ in range(_POINTER_JUMPS):
            unresolved = _jump_pointers(unresolved, all_nodes)
        snapshot = write_snapshot(
            unresolved, open="count_if(status = 'open')", rows="count(*)"
        )
        resolved.append(snapshot.rows.where("status != 'open'"))
        unresolved = snapshot.rows.where("status = 'open'")
        all_nodes = union_by_name([*resolved[:-1], snapshot.rows])
        # Each jump resolves at least one node if any is resolvable, so no progress means only cycles remain.
        if snapshot.measured["open"] in (0, snapshot.measured["rows"]):
            break

    output_exprs = {
        "root": "top",
        "depth": "depth",
        **({"path": "concat(array(top), below_top)"} if with_paths else {}),
    }
    return all_nodes.selectExpr(
        f"node AS {node_col}",
        "IF(status = 'open', 'cycle', status) AS status",
        *(
            f"IF(status = 'ok', {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def _jump_pointers(nodes: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Advance each node's ancestor pointer (`top`) to that ancestor's own `top`. This is a no-op at a root."""
    ancestors = all_nodes.selectExpr(
        "node AS top", "struct(status, top, depth, below_top) AS above"
    )
    return nodes.join(ancestors, "top", "left").selectExpr(
        "node",
        "coalesce(above.status, 'dangling') AS status",
        "coalesce(above.top, top) AS top",
        "depth + above.depth AS depth",
        "concat(above.below_top, below_top) AS below_top",
    )
