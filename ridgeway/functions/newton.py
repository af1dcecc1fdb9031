"""Newton's method for logistic regression, using sums that can be aggregated across any partitioning of the rows.

The likelihood has no unique finite maximum if and only if some direction decreases no row's margin (Albert and
Anderson 1984). A fit is rejected only once such a separating direction (`witness`) is verified against all rows.
Candidates come from projecting the estimates, or a Newton step, onto the null space of the uncertain (low-margin)
rows, which leaves their margins unchanged. If a candidate fails, the rows whose margins it did not increase are also
treated as uncertain in the next attempt.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np

MAX_STEPS = 200
# Convergence thresholds: the largest relative change in an estimate, and a likelihood gain below rounding error.
_TOLERANCE, _NO_GAIN = 1e-8, 1e-22
# Eigenvalues of a scaled matrix below this fraction of the largest are treated as zero.
_SINGULARITY_TOLERANCE = 1e-13
# A row is confidently classified if its margin is at least `_SURE_MARGIN`. A margin counts as unchanged if the
# witness moves it by less than `_ROUNDING` times the maximum possible change.
_SURE_MARGIN, _ROUNDING = 12, 1e-9

STATE_SCHEMA = """struct<
    status: string, steps: int, n: bigint, positives: bigint, log_likelihood: double,
    estimates: array<double>, direction: array<double>, std_errors: array<double>, witness: array<double>>"""
# SQL equivalent of `NewtonState.probe` for a column named `state`.
PROBE = "concat(zip_with(state.estimates, state.direction, (estimate, change) -> estimate + change), state.witness)"


def compute_likelihood_sums(rows: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Compute the partial aggregates for one Newton step as a flat array.

    The array holds the counts of rows, positive labels, confident rows and rows that violate the witness; the
    log-likelihood, gradient and information matrix at the trial estimates; and the Gram matrix of the uncertain rows.

    `rows` is the design matrix, including the intercept column, with the 0/1 label as its last column.
    `probe` comes from `NewtonState.probe`.
    """
    design, sign = rows[:, :-1], 2 * rows[:, -1] - 1
    margin, margin_delta = sign * (np.reshape(probe, (2, -1)) @ design.T)
    loss = np.logaddexp(0, -margin)
    abs_witness = np.abs(probe[design.shape[1] :])
    tolerance = _ROUNDING * np.abs(design).max(axis=0, initial=0) @ abs_witness
    is_unseparated = abs_witness.any() & (margin_delta <= tolerance)
    error_prob = np.exp(-margin - loss)
    uncertain = design[(margin < _SURE_MARGIN) | is_unseparated]
    information = design.T @ (design * (error_prob * np.exp(-loss))[:, None])
    sums = [
        len(rows),
        rows[:, -1].sum(),
        len(rows) - len(uncertain),
        np.sum(margin_delta < -tolerance),
        -loss.sum(),
    ]
    return np.concatenate(
        [
            sums,
            design.T @ (sign * error_prob),
            information.ravel(),
            (uncertain.T @ uncertain).ravel(),
        ]
    )


def likelihood_sums_length(n_terms: int) -> int:
    return 5 + n_terms + 2 * n_terms**2


@dataclass(frozen=True)
class NewtonState:
    """Solver state: `estimates` holds the best coefficients so far, and `probe` is evaluated next.

    `status` is 'running', 'ok', 'no_fit' if it is proven that no unique finite maximum exists, or
    'unfinished' if the step limit was reached or the sums overflowed before either outcome was established.
    """

    status: str
    steps: int
    n: int
    positives: int
    log_likelihood: float
    estimates: list[float]
    direction: list[float]
    std_errors: list[float]
    witness: list[float]

    @classmethod
    def start(cls, estimates: list[float]) -> "NewtonState":
        zeros = [0.0] * len(estimates)
        return cls("running", 0, 0, 0, -np.inf, zeros, list(estimates), zeros, zeros)

    @property
    def probe(self) -> np.ndarray:
        """The trial estimates concatenated with the candidate separating direction."""
        return np.append(np.add(self.estimates, self.direction), self.witness)

    def as_dict(self) -> dict:
        return asdict(self)

    def advance(self, sums: np.ndarray) -> "NewtonState":
        """Return the next state, given `compute_likelihood_sums` at `probe` aggregated over all rows."""
        p = len(self.estimates)
        (n, positives, n_confident, n_violations, log_lik), gradient, trial = (
            sums[:5],
            sums[5 : 5 + p],
            self.probe[:p],
        )
        information, uncertain_gram = sums[5 + p :].reshape(2, p, p)
        state = replace(self, steps=self.steps + 1, n=int(n), positives=int(positives))
        # A likelihood above 0.5 means every row is classified correctly, so the trial estimates separate the classes.
        if (
            positives in (0, n)
            or log_lik > -np.log(2)
            or (any(self.witness) and not n_violations)
        ):
            return replace(state, status="no_fit")
        if state.steps > MAX_STEPS or not np.isfinite(uncertain_gram).all():
            return replace(state, status="unfinished")
        if not log_lik >= max(self.log_likelihood, -n * np.log(2)) * (1 + 1e-10):
            return replace(
                state, direction=[component / 2 for component in self.direction]
            )

        _, uncertain_null_proj = _inverse_and_null_projection(uncertain_gram)
        if uncertain_null_proj.any() and not n_confident:
            return replace(state, status="no_fit")
        covariance, info_null_proj = _inverse_and_null_projection(information)
        direction = covariance @ (gradient - info_null_proj.T @ gradient)
        std_errors = np.sqrt(covariance.diagonal())
        witness = _next_separating_direction(
            uncertain_null_proj, self.witness, direction if state.steps % 3 else trial
        )
        state = replace(
            state,
            log_likelihood=float(log_lik),
            std_errors=std_errors.tolist(),
            witness=witness,
        )
        relative_step = np.max(
            np.abs(direction) / (np.abs(trial) + np.minimum(std_errors, 1))
        )
        if not any(witness) and (
            relative_step <= _TOLERANCE or gradient @ direction < _NO_GAIN
        ):
            return replace(state, status="ok", estimates=(trial + direction).tolist())
        return replace(state, estimates=trial.tolist(), direction=direction.tolist())


def fit_block(rows: np.ndarray) -> NewtonState:
    """Run Newton's method to completion on an in-memory block of rows."""
    state = NewtonState.start([0.0] * (rows.shape[1] - 1))
    while state.status == "running":
        state = state.advance(compute_likelihood_sums(rows, state.probe))
    return state


def _next_separating_direction(
    null_proj: np.ndarray, prev_witness: list[float], fallback: np.ndarray
) -> list[float]:
    """Project the previous witness, or `fallback` if there is none, onto the null space.

    The result is scaled to a maximum absolute value of 1, or is all zeros if the projection is negligible.
    """
    candidate = np.array(prev_witness) if any(prev_witness) else fallback
    projected = null_proj @ candidate
    max_abs = np.abs(projected).max()
    return (
        projected / max_abs
        if max_abs > _ROUNDING * np.abs(candidate).max()
        else 0 * projected
    ).tolist()


def _inverse_and_null_projection(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse of a Gram matrix and the projection onto its null space, regardless of feature scale.

    Small eigenvalues are clamped to keep the inverse finite.
    """
    scale = np.sqrt(matrix.diagonal())
    # Clamp the scale so that a feature whose rows have near-zero weight is not amplified to look informative.
    scale = np.maximum(scale, _ROUNDING * (scale.max() or 1))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / scale / scale[:, None])
    cutoff = _SINGULARITY_TOLERANCE * max(eigenvalues[-1], 1)
    null_basis = eigenvectors[:, eigenvalues <= cutoff]
    inverse = (
        (eigenvectors / np.maximum(eigenvalues, cutoff))
        @ eigenvectors.T
        / scale
        / scale[:, None]
    )
    return inverse, null_basis @ null_basis.T * scale / scale[:, None]
