"""Sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given a weight `x`, the `c` customers of one dish occupy `t` tables with probability proportional
to `S(c, t) * x**t`, where `S` is the generalised Stirling number for the discount (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney", 2006). The weight is the dish's parent probability times
an auxiliary gamma variable for the restaurant. Dishes are conditionally independent given those,
which allows a Gibbs sweep to run in parallel.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# The distribution is computed exactly up to this many customers. Larger counts use an
# approximation whose error is a fraction of one table.
MAX_EXACT_CUSTOMERS = 1024


class PitmanYorPrior(NamedTuple):
    """Pitman-Yor process parameters: a discount between 0 and 1, and a positive strength."""

    discount: float
    strength: float

    def openness(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable, given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its parent probability."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )


@lru_cache(maxsize=2)
def log_stirling(largest: int, discount: float) -> np.ndarray:
    """Compute `log S(c, t)` for `c` and `t` from 0 to `largest`."""
    log_s = np.full((largest + 1, largest + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(largest):
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], existing_table_term
        )
    return log_s


def sample_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count for each dish."""
    weights = np.maximum(weights, 1e-300)
    tables = np.minimum(customers, 1)
    log_s = log_stirling(MAX_EXACT_CUSTOMERS, discount)
    order = np.argsort(customers, kind="stable")
    bounds = np.searchsorted(customers[order], np.arange(MAX_EXACT_CUSTOMERS + 2))
    for count in 2 + np.flatnonzero(np.diff(bounds[2:])):
        dishes = order[bounds[count] : bounds[count + 1]]
        choices = np.arange(1, count + 1)
        logits = log_s[count, choices] + np.log(weights[dishes])[:, None] * choices
        tables[dishes] = choices[
            (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
        ]
    approx_dishes = order[bounds[-1] :]
    tables[approx_dishes] = _sample_tables_approx(
        customers[approx_dishes], weights[approx_dishes], discount, rng
    )
    return tables


def _sample_tables_approx(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts for large customer counts, using the saddle-point mean and variance.

    The number of tables other than the first customer's is Poisson, and their sizes are
    independent. The sizes are exponentially tilted by `z` so that their expected total equals the
    customer count, and then conditioned on that total.
    """
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 60.0)
    for _ in range(50):
        log_odds = (low + high) / 2
        odds = np.exp(log_odds)
        z, one_minus_z = odds / (1 + odds), 1 / (1 + odds)
        first_size = (1 - discount) * odds
        others_size = weights * z * one_minus_z ** (discount - 1)
        exceeds_target = first_size + others_size > customers - 1
        low = np.where(exceeds_target, low, log_odds)
        high = np.where(exceeds_target, log_odds, high)

    mean = np.maximum(-weights / discount * np.expm1(-discount * np.log1p(odds)), 1e-12)
    size_variance = others_size * (1 + first_size) + first_size / one_minus_z
    explained_ratio = np.clip(others_size**2 / (size_variance * mean), 1e-6, 1)
    trials = np.ceil(mean / explained_ratio).astype(np.int64)
    return np.minimum(1 + rng.binomial(trials, mean / trials), customers)
