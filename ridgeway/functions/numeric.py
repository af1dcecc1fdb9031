"""Numeric Spark SQL expressions."""


def all_finite(*values: str) -> str:
    """Return a predicate that is true if none of the values is null, NaN or infinite."""
    conditions = (
        f"{v} IS NOT NULL AND abs(double({v})) < double('inf')" for v in values
    )
    return f"({' AND '.join(conditions)})"


def finite_or_null(value: str) -> str:
    return f"IF({all_finite(value)}, double({value}), NULL)"


def sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def classify(score: str, threshold: float = 0.5) -> str:
    """Classify a score as 1 at or above the threshold, 0 below it, or null if it is not finite."""
    return f"IF({all_finite(score)}, int({score} >= {float(threshold)!r}D), NULL)"


def evenly_spaced(low: str, high: str, index: str, n_points: int) -> str:
    """Return the `index`-th of `n_points` evenly spaced values from `low` to `high`, with exact endpoints."""
    return f"IF({index} = {n_points - 1}, {high}, {low} + {index} * (({high} - {low}) / {n_points - 1}))"


def straight_line(x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the planar Euclidean distance."""
    dx = f"double({x1} - {x2})"
    dy = f"double({y1} - {y2})"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def exact_product(a: str, b: str) -> str:
    """Multiply two 64-bit integers without overflow or loss of precision."""
    return f"(CAST({a} AS decimal(19, 0)) * CAST({b} AS decimal(19, 0)))"


def exact_squared_distance(x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute the exact squared distance between integer points, for comparisons where ties matter."""
    dx, dy = f"{x1} - {x2}", f"{y1} - {y2}"
    return f"({exact_product(dx, dx)} + {exact_product(dy, dy)})"
