"""Newton's method for concave log-likelihoods whose derivatives are aggregated in Spark.

MLlib has no proportional-hazards model, and its logistic regression returns coefficients even when no
maximum exists. Effect sizes are meant to be reported, so this solver detects that case and returns None.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

# The final step is still applied, so the remaining error is about the square of this tolerance.
TOLERANCE = 1e-5

_MAX_PASSES = 200
_SMALLEST_GAIN = 1e-10
_SMALLEST_CURVATURE = 1e-12


@dataclass(frozen=True)
class Likelihood:
    """A log-likelihood and its derivatives at one point.

    ``magnitude`` is the scale of the sums used to compute each diagonal entry of ``information``.
    Curvature that is negligible relative to it is rounding error.
    """

    value: float
    gradient: np.ndarray
    information: np.ndarray
    magnitude: np.ndarray

    def step(self) -> np.ndarray | None:
        """Return the Newton step, or None if the quadratic approximation has no unique maximum."""
        if not np.all(self.magnitude > 0):
            return None
        scale = np.sqrt(self.magnitude)
        curvature = self.information / np.outer(scale, scale)
        if np.linalg.eigvalsh(curvature)[0] < _SMALLEST_CURVATURE:
            return None
        return np.linalg.solve(curvature, self.gradient / scale) / scale

    def is_no_worse_than(self, other: "Likelihood") -> bool:
        is_finite = np.isfinite(self.value) and np.isfinite(self.information).all()
        return bool(is_finite and self.value >= other.value - 1e-10 * abs(other.value))


class _NewtonSearch:
    """Optimiser state for one model: the next point to evaluate and, once converged, the result."""

    def __init__(self, start: np.ndarray, tolerance: float):
        self.trial = start
        self.result: np.ndarray | None = None
        self.is_over = False
        self._tolerance = tolerance
        self._best_point, self._best = start, None
        self._last_stride = np.inf

    def advance(self, likelihood: Likelihood) -> None:
        if self._best is not None and not likelihood.is_no_worse_than(self._best):
            self.trial = (self._best_point + self.trial) / 2
            return
        self._best_point, self._best = self.trial, likelihood
        step = likelihood.step()
        if step is None:
            self.is_over = True
        elif np.all(np.abs(step) <= self._tolerance * (1 + np.abs(self.trial))):
            self.is_over, self.result = True, self.trial + step
        elif (
            likelihood.gradient @ step < _SMALLEST_GAIN
            and np.linalg.norm(step) > self._last_stride / 2
        ):
            self.is_over = True
        else:
            self.trial, self._last_stride = self.trial + step, np.linalg.norm(step)


def maximise(
    evaluate: Callable[[np.ndarray], Iterable[Likelihood]],
    starts: Iterable[np.ndarray],
    tolerance: float = TOLERANCE,
) -> list[np.ndarray | None]:
    """Return each model's maximum-likelihood coefficients, or None if it has no unique finite maximum.

    ``evaluate`` receives one row of coefficients per model, so that independent models can share passes
    over the data. Collinearity is detected as near-zero curvature, and separation as steps that do not
    shrink although the likelihood no longer improves. A step that overshoots is halved. Raises
    ``RuntimeError`` if a search has neither converged nor been found degenerate within the pass limit.
    """
    searches = [_NewtonSearch(start, tolerance) for start in starts]
    for _ in range(_MAX_PASSES):
        likelihoods = evaluate(np.array([search.trial for search in searches]))
        for search, likelihood in zip(searches, likelihoods, strict=True):
            if not search.is_over:
                search.advance(likelihood)
        if all(search.is_over for search in searches):
            return [search.result for search in searches]
    raise RuntimeError(f"the fit did not converge in {_MAX_PASSES} passes")
