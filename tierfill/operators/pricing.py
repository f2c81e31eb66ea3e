"""Solver for the sparse linear program of a single :mod:`tierfill.operators.packing` shard."""

from typing import NamedTuple

import numpy as np
import pandas as pd

_EPOCHS, _STEPS = 60, 100
_CONVERGENCE_TOLERANCE = 1e-6


class RequirementMatrix(NamedTuple):
    """Sparse COO matrix: one unit of ``items[n]`` consumes ``units[n]`` of ``resources[n]``."""

    items: np.ndarray
    resources: np.ndarray
    units: np.ndarray

    def usage(self, amounts: np.ndarray) -> np.ndarray:
        """Return the usage of each resource for the given item amounts."""
        return np.bincount(self.resources, self.units * amounts[self.items])

    def cost(self, prices: np.ndarray) -> np.ndarray:
        """Return the unit cost of each item at the given resource prices."""
        return np.bincount(self.items, self.units * prices[self.resources])


def optimize_amounts_and_prices(
    matrix: RequirementMatrix,
    limits: np.ndarray,
    amounts: np.ndarray,
    shares: np.ndarray,
    prices: np.ndarray,
    elasticity: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Update ``amounts`` and dual ``prices`` to maximize total units within the stock ``shares``.

    Raising a resource's price above its initial value adds ``elasticity`` times the difference to
    its stock. Uses the primal-dual hybrid gradient method with diagonal preconditioning (Pock and
    Chambolle 2011). Each epoch restarts from the previous epoch's average, with step sizes rescaled
    to the current values. Iterations are capped; for more precision, call again with the result.
    """
    base_stock = shares - elasticity * prices
    reference_price = matrix.usage(np.ones(len(limits))) / matrix.usage(
        matrix.cost(np.ones(len(prices)))
    )
    amount_scale = limits
    price_scale = np.maximum(prices, reference_price)
    for _ in range(_EPOCHS):
        amount_step = amount_scale / matrix.cost(price_scale)
        price_step = price_scale / matrix.usage(amount_scale)
        amount_sum = price_sum = 0
        for _ in range(_STEPS):
            next_amounts = np.clip(
                amounts + amount_step * (1 - matrix.cost(prices)), 0, limits
            )
            raw_prices = prices + price_step * (
                matrix.usage(2 * next_amounts - amounts) - base_stock
            )
            amounts = next_amounts
            prices = np.maximum(raw_prices / (1 + price_step * elasticity), 0)
            amount_sum = amount_sum + amounts
            price_sum = price_sum + prices
        amounts = amount_sum / _STEPS
        prices = price_sum / _STEPS
        stock = base_stock + elasticity * prices
        usage = matrix.usage(amounts)
        upper_bound = prices @ stock + limits @ np.maximum(1 - matrix.cost(prices), 0)
        if (
            usage <= stock * (1 + _CONVERGENCE_TOLERANCE)
        ).all() and upper_bound <= amounts.sum() * (1 + _CONVERGENCE_TOLERANCE):
            break
        amount_scale = (3 * amount_scale + amounts + 1e-3 * limits) / 4
        price_scale = (3 * price_scale + prices + 1e-3 * reference_price) / 4
    return amounts, prices


def consolidate_amounts(
    matrix: RequirementMatrix, limits: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Fill items with identical requirements in order, for fewer partial fills at equal usage."""
    signatures = matrix.cost(
        np.random.default_rng(0).random(matrix.resources.max() + 1)
    )
    preceding_limits = pd.Series(limits).groupby(signatures).cumsum() - limits
    return np.clip(
        (
            pd.Series(amounts).groupby(signatures).transform("sum") - preceding_limits
        ).values,
        0,
        limits,
    )
