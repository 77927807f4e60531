"""Proximal Newton method (Lee, Sun and Saunders, 2014) for a batch of penalised convex problems.

Each step minimises the penalty plus a quadratic model of the loss, whose Hessian is a weighted Gram matrix. Like the
gradient, it is a sum over rows, so a step needs one pass over the data, and convergence takes about a dozen steps.
``propose_step`` runs where the matrices are aggregated, so ``NewtonOptimiser`` never receives a Hessian.
"""

from __future__ import annotations

import numpy as np

_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 100 * np.finfo(float).eps
# Added to the scaled Hessian's unit diagonal so that duplicate features don't make it singular.
_RIDGE = 1e-10
# A step only needs to decrease the quadratic model, so the inner solver may stop early.
_MAX_SOLVES_PER_STEP = 60


def propose_step(
    point: np.ndarray, sums: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """Compute a proposal for ``NewtonOptimiser.advance`` from the loss, gradient and upper Gram triangle at a point.

    It holds the objective, the subgradient's max norm, the full step's predicted change, and the point after that step.
    """
    n_params = len(point)
    gradient = sums[1 : n_params + 1] + l2 * point
    hessian = np.zeros((n_params, n_params))
    hessian[np.triu_indices(n_params)] = sums[n_params + 1 :]
    hessian += np.triu(hessian, 1).T + np.diag(l2)
    # Scale by the diagonal (Jacobi preconditioning) so that an extreme outlier doesn't make the matrix ill-conditioned.
    scales = np.sqrt(np.maximum(np.diag(hessian), _RIDGE))
    scaled_hessian = hessian / np.outer(scales, scales) + _RIDGE * np.eye(n_params)
    next_point = (
        _minimise_quadratic_model(
            point * scales, gradient / scales, scaled_hessian, l1 / scales
        )
        / scales
    )
    objective = sums[0] + l1 @ np.abs(point) + l2 @ point**2 / 2
    predicted_change = gradient @ (next_point - point) + l1 @ (
        np.abs(next_point) - np.abs(point)
    )
    return np.concatenate(
        [
            [objective, np.abs(_slope(point, gradient, l1)).max(), predicted_change],
            next_point,
        ]
    )


def _slope(point: np.ndarray, gradient: np.ndarray, l1: np.ndarray) -> np.ndarray:
    """Return the objective's minimum-norm subgradient. At zero, the L1 term soft-thresholds the gradient."""
    return gradient + np.where(
        point == 0, np.clip(-gradient, -l1, l1), l1 * np.sign(point)
    )


def _minimise_quadratic_model(
    point: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Run an active-set search: guess the signs, solve for the nonzero coefficients, and clamp sign changes at zero."""
    pinned = np.zeros(len(point), bool)
    subproblem_solved = False
    for _ in range(_MAX_SOLVES_PER_STEP):
        subgradient = _slope(point, gradient, l1)
        entering = (point == 0) & (subgradient != 0) & ~pinned
        if subproblem_solved and not entering.any():
            break
        free = (point != 0) | entering
        signs = np.sign(np.where(point, point, -subgradient))
        step = np.zeros(len(point))
        step[free] = np.linalg.solve(hessian[np.ix_(free, free)], -subgradient[free])
        crossing = (l1 > 0) & ((point + step) * signs < 0)
        if (crossing & entering).any():
            pinned |= crossing & entering
            continue
        if crossing.any():
            # Stopping at the first zero crossing always lowers the model; clamping several often lowers it further.
            breakpoints = np.where(
                crossing, -point / np.where(crossing, step, 1), np.inf
            )
            step_sizes = np.append(breakpoints[crossing], 1)[:, None]
            steps = np.where(step_sizes >= breakpoints, -point, step_sizes * step)
            step = steps[
                (steps @ subgradient + np.vecdot(steps @ hessian, steps) / 2).argmin()
            ]
        point = point + step
        gradient = gradient + hessian @ step
        subproblem_solved = not crossing.any()
        pinned = np.zeros_like(pinned) if subproblem_solved else point == 0
    return point


class NewtonOptimiser:
    """Optimiser state for a batch of problems, one per row.

    While any problems are ``open``, call ``propose_step`` at their ``trial`` points and pass the results to
    ``advance``. A problem has ``converged`` once its subgradient's max norm is at most ``tolerance`` times its
    objective, as in ``QuasiNewtonOptimiser``.
    """

    def __init__(self, start: np.ndarray, tolerance: float, max_steps: int):
        self.solution = start.copy()
        self.trial = start
        self.open = np.arange(len(start))
        self.converged = np.zeros(len(start), bool)
        self._tolerance = tolerance
        self._steps_left = max_steps
        self._objective = np.full(len(start), np.inf)
        self._promise = np.zeros(len(start))

    def advance(self, proposals: np.ndarray) -> None:
        """Accept trial points that meet the Armijo condition, halve the other steps, and close finished problems."""
        (objective, subgradient_norm, predicted_change), next_points, active = (
            proposals[:, :3].T,
            proposals[:, 3:],
            self.open,
        )
        threshold = (
            self._objective[active] * (1 + _ROUNDING_TOLERANCE)
            + _SUFFICIENT_DECREASE * self._promise[active]
        )
        accepted = objective <= threshold
        self.solution[active[accepted]], self._objective[active[accepted]] = (
            self.trial[accepted],
            objective[accepted],
        )
        self._promise[active] = np.where(
            accepted, predicted_change, self._promise[active] / 2
        )
        self.converged[active] = accepted & (
            subgradient_norm <= self._tolerance * objective
        )
        self._steps_left -= 1
        still_active = ~self.converged[active] & (self._steps_left > 0)
        trial = np.where(
            accepted[:, None], next_points, (self.solution[active] + self.trial) / 2
        )
        self.open, self.trial = active[still_active], trial[still_active]
