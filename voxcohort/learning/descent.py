"""Orthant-wise limited-memory quasi-Newton (OWL-QN; Andrew and Gao, 2007) for a batch of penalised convex problems.

The optimiser only uses losses and their derivatives, so it takes the same steps whether they are computed within
one task or in a distributed pass. All problems in a batch share each pass.
"""

from __future__ import annotations

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_STEPS_PER_RESCALE = 30
# A coefficient is stiff (ill-conditioned) if its curvature exceeds the intercept's by more than this factor.
_STIFFNESS = 1e6


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right)[:, None]


class QuasiNewtonOptimiser:
    """Minimises ``loss(b) + l1 . |b| + l2 . b^2 / 2``, with one problem per row and the intercept in the last column.

    While any problems are ``open``, evaluate the loss at their ``trial`` points and call ``advance``, calling
    ``rescale`` first if ``wants_curvature`` is true. A problem has ``converged`` only when it meets the optimality
    condition: no pseudo-gradient component exceeds ``tolerance`` times the objective in magnitude. Slow progress is
    never treated as convergence. ``noise`` is the relative rounding error of the losses.

    An extreme outlier makes its feature's coefficient stiff, with a curvature that changes at every step until the
    outlier is fitted. Stiff coefficients take plain Newton steps and are excluded from the L-BFGS history.
    """

    def __init__(
        self,
        l1: np.ndarray,
        l2: np.ndarray,
        start: np.ndarray,
        tolerance: float,
        noise: float,
        max_steps: np.ndarray,
    ):
        self.solution = start.copy()
        self.trial = start
        self.open = np.arange(len(l1))
        self.converged = np.zeros(len(l1), bool)
        self._tolerance = tolerance
        self._noise = noise
        self._steps = 0
        self._max_steps = max_steps
        self._l1 = l1
        self._l2 = l2
        self._scale = np.ones_like(l1)
        self._stretch = np.ones((len(l1), 1))
        self._point = start
        self._value = np.full((len(l1), 1), np.inf)
        self._stiff = np.zeros(l1.shape, bool)
        self._gradient, self._slope = np.zeros((2, *l1.shape))
        self._memory: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    @property
    def wants_curvature(self) -> bool:
        """Whether ``rescale`` should be called before the next step."""
        return self._steps % _STEPS_PER_RESCALE == 0 or bool(self._stiff.any())

    def rescale(self, curvature: np.ndarray) -> None:
        """Update the diagonal preconditioner from the loss's second derivative for each coefficient."""
        self._scale = 1 / (curvature + self._l2 + self._l1 + 1e-12)
        self._stiff = curvature > _STIFFNESS * curvature[:, -1:]

    def advance(self, loss: np.ndarray, gradient: np.ndarray) -> None:
        """Accept trial points that pass the line search, halve the rejected steps, and drop finished problems."""
        objective = (
            loss[:, None]
            + _rowwise_dot(self._l1, np.abs(self.trial))
            + _rowwise_dot(self._l2, self.trial**2) / 2
        )
        step = self.trial - self._point
        gradient = gradient + self._l2 * self.trial
        accepted = self._is_good(step, objective, gradient)
        gradient = np.where(accepted, gradient, self._gradient)
        self._remember(step * accepted, gradient - self._gradient)
        self._point, self._gradient = (
            np.where(accepted, self.trial, self._point),
            gradient,
        )
        self._value = np.where(accepted, objective, self._value)
        # At zero, use the L1 subgradient that cancels as much of the gradient as possible.
        l1_subgradient = np.clip(-gradient, -self._l1, self._l1)
        self._slope = gradient + np.where(
            self._point == 0, l1_subgradient, self._l1 * np.sign(self._point)
        )
        self.trial = np.where(accepted, self._next_trial(), self._point + step / 2)
        self.solution[self.open] = self._point
        self.converged[self.open] = (
            np.abs(self._slope) <= self._tolerance * self._value
        ).all(axis=1) & accepted[:, 0]
        self._steps += 1
        self._keep(
            ~self.converged[self.open] & (self._steps < self._max_steps[self.open])
        )

    def _is_good(
        self, step: np.ndarray, objective: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Check the Armijo sufficient-decrease condition.

        Falls back to directional derivatives when the change is within rounding error (Hager and Zhang, 2005).
        """
        start_slope = _rowwise_dot(self._slope, step)
        end_slope = _rowwise_dot(
            gradient + self._l1 * np.sign(self._point + self.trial), step
        )
        within_noise = np.abs(objective - self._value) <= self._noise * objective
        return np.where(
            within_noise,
            end_slope <= -0.8 * start_slope,
            objective <= self._value + _SUFFICIENT_DECREASE * start_slope,
        )

    def _remember(self, step: np.ndarray, grad_diff: np.ndarray) -> None:
        """Add a step and its gradient difference to the history, ignoring stiff coefficients and those held at zero."""
        step = step * ~self._stiff
        grad_diff = grad_diff * (step != 0)
        curvature = _rowwise_dot(step, grad_diff)
        is_valid = curvature > 1e-300
        self._stretch = np.divide(
            curvature,
            _rowwise_dot(grad_diff, self._scale * grad_diff),
            out=self._stretch,
            where=is_valid,
        )
        self._memory = [
            *self._memory[1 - _HISTORY_SIZE :],
            (step, grad_diff, is_valid / np.where(is_valid, curvature, 1)),
        ]

    def _next_trial(self) -> np.ndarray:
        """A full quasi-Newton step by the two-loop recursion, in which no penalised coefficient crosses zero."""
        direction, alphas = -self._slope * ~self._stiff, []
        for step, grad_diff, rho in reversed(self._memory):
            alphas.append(rho * _rowwise_dot(step, direction))
            direction -= alphas[-1] * grad_diff
        newton_damping = 1 / np.maximum(self._stiff.sum(axis=1, keepdims=True), 1)
        step_sizes = np.where(self._stiff, newton_damping, self._stretch) * self._scale
        direction *= step_sizes
        for step, grad_diff, rho in self._memory:
            direction += (
                alphas.pop() - rho * _rowwise_dot(grad_diff, direction)
            ) * step
        gradient_step = -step_sizes * self._slope
        direction = np.where(self._stiff, gradient_step, direction)
        orthant = np.sign(np.where(self._point, self._point, -self._slope))

        def project(direction: np.ndarray) -> np.ndarray:
            target = self._point + direction
            return np.where((self._l1 > 0) & (target * orthant <= 0), 0, target)

        trial = project(direction)
        # Orthant projection can leave too little descent; the scaled gradient step is always a descent direction.
        needs_fallback = _rowwise_dot(
            self._slope, trial - self._point
        ) > 0.1 * _rowwise_dot(self._slope, direction)
        return (
            np.where(needs_fallback, project(gradient_step), trial)
            if needs_fallback.any()
            else trial
        )

    def _keep(self, unfinished: np.ndarray) -> None:
        """Drop finished problems from the working state so that later steps skip them."""
        if unfinished.all():
            return
        for (
            name
        ) in "open trial _l1 _l2 _scale _stretch _stiff _point _value _gradient _slope".split():
            setattr(self, name, getattr(self, name)[unfinished])
        self._memory = [
            tuple(array[unfinished] for array in entry) for entry in self._memory
        ]
