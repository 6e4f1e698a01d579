"""Blocked Gibbs update for a dish's table count in the Chinese restaurant process.

Predictions depend on a seating arrangement only through its table count. The arrangements of ``c``
customers at ``t`` tables have total weight ``S(c, t) * x ** t``, where ``S`` is a generalised
Stirling number parameterised by the discount and ``x`` is the new-table weight (Teh, "A Bayesian
interpretation of interpolated Kneser-Ney", 2006). Sampling ``t`` directly mixes in one step,
whereas resampling individual customers takes many sweeps.
"""

import numpy as np

from swelter.llm.arrays import iter_group_indices

MAX_EXACT_CUSTOMERS = 128
NEWTON_STEPS = 12
# At this many trials per expected success, a binomial is effectively a Poisson distribution.
POISSON_APPROX_THRESHOLD = 1e4


class SeatingSampler:
    def __init__(self, discount: float):
        if not 0 < discount < 1:
            raise ValueError("a discount must lie strictly between 0 and 1")
        self._discount = discount
        self._log_stirling = log_stirling(MAX_EXACT_CUSTOMERS, discount)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, generator: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count, given its customer count and new-table weight."""
        tables = np.minimum(customers, 1)
        log_weights = np.log(np.maximum(weights, 1e-200))
        for count, idx in iter_group_indices(
            np.minimum(customers, MAX_EXACT_CUSTOMERS + 1)
        ):
            if count > MAX_EXACT_CUSTOMERS:
                large_counts = customers[idx]
                tables[idx] += self._draw_crowded(
                    large_counts, log_weights[idx], generator
                )
            elif count > 1:
                mass = self._log_stirling[count, 1 : count + 1, None] + np.outer(
                    np.arange(count), log_weights[idx]
                )
                mass = np.exp(mass - mass.max(axis=0)).cumsum(axis=0)
                tables[idx] += (mass < mass[-1] * generator.random(len(idx))).sum(
                    axis=0
                )
        return tables

    def _draw_crowded(
        self,
        customers: np.ndarray,
        log_weights: np.ndarray,
        generator: np.random.Generator,
    ) -> np.ndarray:
        """Sample the number of tables beyond the first, for counts too large for a Stirling lookup.

        Uses a binomial approximation matching the mean and variance at the saddle point ``z`` of
        the generating function, which solves ``x z (1 - z) ** (discount - 1) = customers - 1``.
        """
        exponent = 1 - self._discount
        max_extra = customers - 1
        logit = np.log(max_extra) - log_weights
        for _ in range(NEWTON_STEPS):
            log_z = -np.logaddexp(0, -logit)
            log_one_minus_z = -np.logaddexp(0, logit)
            residual = (
                log_weights + log_z - exponent * log_one_minus_z - np.log(max_extra)
            )
            logit -= residual / (1 - self._discount * np.exp(log_z))
        mean_factor = (
            -np.expm1(-self._discount * np.logaddexp(0, logit)) / self._discount
        )
        mean = np.minimum(np.exp(log_weights) * mean_factor, max_extra)
        log_trials = (
            2 * np.log(mean)
            + np.logaddexp(0, logit + np.log(exponent))
            - np.log(max_extra)
        )
        trials = np.exp(
            np.minimum(log_trials, np.log(POISSON_APPROX_THRESHOLD * (mean + 1)))
        )
        trials = trials.round().clip(np.ceil(mean))
        return np.minimum(
            generator.binomial(trials.astype(np.int64), mean / trials), max_extra
        )


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` for all ``c`` and ``t`` up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(max_customers):
        tables = np.arange(1, customers + 1)
        existing_table_term = (
            np.log(customers - discount * tables) + log_s[customers, tables]
        )
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers, tables - 1], existing_table_term
        )
    return log_s
