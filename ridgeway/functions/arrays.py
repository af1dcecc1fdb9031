"""Spark SQL expressions for arrays and small matrices."""


def total(values: str) -> str:
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + value)"


def dot(left: str, right: str) -> str:
    return total(f"zip_with({left}, {right}, (l, r) -> l * r)")


def cumulative_sums(values: str) -> str:
    """Compute the prefix sums of a non-empty array in log2(n) doubling passes, without a shuffle."""
    return f"""aggregate(
        sequence(0, int(log2(size({values})))), {values},
        (sums, pass) -> transform(sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, pass)), 0)))"""


def diagonal(matrix: str, width: int, index: int) -> str:
    """Return the diagonal element at `index` of a row-major square matrix."""
    return f"{matrix}[{index * (width + 1)}]"


def sweep(matrix: str, width: int, pivots: str) -> str:
    """Apply the sweep operator (Goodnight 1979) to a row-major covariance matrix.

    Sweeping on a set of predictors regresses every other variable on them. In the result, the predictor block
    holds its negated inverse, element (predictor, other) is a slope, and element (other, other) is a residual
    variance. A pivot that is constant or collinear with earlier pivots is skipped: its row and column are set to 0.
    """
    row = f"int(cell div {width})"
    column = f"cell % {width}"
    pivot = f"k * {width + 1}"
    return f"""aggregate({pivots}, {matrix}, (m, k) -> transform(m, (value, cell) -> CASE
        WHEN m[{pivot}] <= 1e-12 * {matrix}[{pivot}] THEN IF({row} = k OR {column} = k, 0D, value)
        WHEN cell = {pivot} THEN -1 / value
        WHEN {row} = k OR {column} = k THEN value / m[{pivot}]
        ELSE value - m[{row} * {width} + k] / m[{pivot}] * m[k * {width} + {column}] END))"""
