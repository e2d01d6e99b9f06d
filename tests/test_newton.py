import numpy as np
import pytest

from cohortlens.models import newton
from cohortlens.models.newton import Likelihood, maximise


def flat_tailed_likelihood(x: np.ndarray) -> Likelihood:
    """Evaluate a likelihood whose low curvature away from the maximum makes a full Newton step from zero overshoot."""
    loss = np.hypot(1, x - 3)
    return Likelihood(-loss[0], (3 - x) / loss, np.diag(loss**-3), loss**-3)


def monotone_likelihood(x: np.ndarray) -> Likelihood:
    gradient = np.exp(-x)
    return Likelihood(-gradient[0], gradient, np.diag(gradient), gradient)


def test_overshooting_steps_are_halved_and_models_terminate_independently():
    optima = maximise(
        lambda points: [
            flat_tailed_likelihood(points[0]),
            monotone_likelihood(points[1]),
        ],
        np.zeros((2, 1)),
    )
    assert optima[0] == pytest.approx([3], abs=1e-9)
    assert optima[1] is None


def test_returns_none_for_singular_hessian():
    singular_likelihood = Likelihood(0.0, np.zeros(2), np.ones((2, 2)), np.ones(2))
    assert maximise(lambda _: [singular_likelihood], np.zeros((1, 2))) == [None]


def test_raises_when_iteration_limit_is_reached(monkeypatch):
    monkeypatch.setattr(newton, "_MAX_PASSES", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        maximise(lambda points: [flat_tailed_likelihood(points[0])], np.zeros((1, 1)))
