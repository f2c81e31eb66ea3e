"""An exact solver for small, dense packing LPs, used as a reference for the optimiser."""

import numpy as np

_EPSILON = 1e-10
_MAX_PIVOTS = 10_000


def solve_linear_program(
    objective: np.ndarray, usage: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise ``objective @ x`` subject to ``usage @ x <= capacity`` and ``0 <= x <= 1``.

    Returns ``x`` and each resource's shadow price. Uses the dual simplex method with bound
    flipping: ``x`` starts at its upper bound, and each pivot fixes the largest bound violation.
    """
    num_resources, num_vars = usage.shape
    relative_usage = usage / capacity[:, None]
    scale = np.maximum(relative_usage.max(axis=0), _EPSILON)
    matrix = np.hstack([relative_usage / scale, np.eye(num_resources)])
    upper = np.append(scale, np.full(num_resources, np.inf))
    # Perturb the objective coefficients to break ties that could cause cycling.
    coeffs = np.append(
        objective / scale * np.linspace(1, 1 + 1e-7, num_vars), np.zeros(num_resources)
    )

    basis = np.arange(num_vars, num_vars + num_resources)
    at_upper = np.arange(num_vars + num_resources) < num_vars
    for _ in range(_MAX_PIVOTS):
        basis_inverse = np.linalg.inv(matrix[:, basis])
        solution = np.where(at_upper, upper, 0.0)
        solution[basis] = basis_inverse @ (1 - matrix @ solution)
        duals = coeffs[basis] @ basis_inverse
        violation = np.maximum(-solution[basis], solution[basis] - upper[basis])
        row = violation.argmax()
        if violation[row] <= _EPSILON:
            return (
                np.clip(solution[:num_vars] / scale, 0, 1),
                np.maximum(duals, 0) / capacity,
            )

        exceeds_upper = solution[basis[row]] > 0
        pivot_coeffs = (basis_inverse[row] @ matrix) * np.where(
            at_upper == exceeds_upper, -1, 1
        )
        pivot_coeffs[basis] = 0
        candidates = np.flatnonzero(pivot_coeffs > _EPSILON)
        ratios = np.abs(coeffs - duals @ matrix)[candidates] / pivot_coeffs[candidates]
        candidates = candidates[np.argsort(ratios, kind="stable")]
        num_flips = np.searchsorted(
            np.cumsum(pivot_coeffs[candidates] * upper[candidates]), violation[row]
        )
        num_flips = min(num_flips, len(candidates) - 1)
        at_upper[candidates[:num_flips]] ^= True
        at_upper[basis[row]] = exceeds_upper
        basis[row] = candidates[num_flips]
        at_upper[basis[row]] = False
    raise RuntimeError(f"The linear programme was not solved in {_MAX_PIVOTS} pivots")
