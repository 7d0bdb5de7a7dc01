"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables t occupied by the
c customers of each dish, so only that count is sampled. Conditional on all other dishes, its
probability is proportional to S(c, t), the generalised Stirling number that sums over seating
arrangements, times the weights of opening tables 2 to t (Buntine and Hutter, "A Bayesian View of
the Poisson-Dirichlet Process", 2012).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Stirling numbers are tabulated up to this customer count. Larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 1024
CHANCES_AT_ONCE = 1 << 18
BISECTIONS = 60

# Maps dish indices and their current table counts to the weight of opening a new table.
NewTableWeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Build a lookup table of log S(c, t) for c and t from 0 to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_s, 0.0)
    for c in range(1, max_customers):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 1] = np.logaddexp(log_s[c, :c], existing_table_term)
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    discount: float,
    weight_fn: NewTableWeightFn,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count from its conditional distribution."""
    tables = np.minimum(customers, 1)
    max_customers = min(
        TABULATED_CUSTOMERS, 1 << int(customers.max(initial=1) - 1).bit_length()
    )
    log_s = log_stirling(max_customers, discount)
    for width in (1 << power for power in range(1, max_customers.bit_length())):
        bucket = np.flatnonzero((customers > width // 2) & (customers <= width))
        for dishes in np.array_split(
            bucket, len(bucket) * width // CHANCES_AT_ONCE + 1
        ):
            log_weights = log_s[customers[dishes], 1 : width + 1]
            log_weights[:, 1:] += np.log(
                weight_fn(dishes[:, None], np.arange(1, width))
            ).cumsum(axis=-1)
            cum_weights = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[dishes] = 1 + (
                cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)
    if len(frequent := np.flatnonzero(customers > TABULATED_CUSTOMERS)):
        tables[frequent] = _sample_normal_approximation(
            frequent, customers[frequent], discount, weight_fn, rng
        )
    return tables


def _sample_normal_approximation(
    dishes: np.ndarray,
    customers: np.ndarray,
    discount: float,
    weight_fn: NewTableWeightFn,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample from a normal distribution matching the mode and curvature of the conditional.

    S(c, t) is c! / t! times a coefficient of g(z)^t, with g(z) = (1 - (1 - z)^d) / d. At the saddle
    point z = 1 - exp(-s), t is c g / (z g'), and S(c, t + 1) / S(c, t) is approximately g / t.
    """

    def evaluate(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the table count at saddle point ``s`` and the log-probability gain from one more table."""
        g = -np.expm1(-discount * s) / discount
        tables = np.maximum(
            customers * g * np.exp((discount - 1) * s) / -np.expm1(-s), 1
        )
        return tables, np.log(g / tables * weight_fn(dishes, tables))

    low = np.zeros(len(dishes))
    high = np.log(customers / discount) / (1 - discount)
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        is_below_mode = evaluate(middle)[1] > 0
        low = np.where(is_below_mode, low, middle)
        high = np.where(is_below_mode, middle, high)
    (mode, gain), (nearby_tables, nearby_gain) = evaluate(high), evaluate(0.999 * high)
    variance = np.minimum(
        (nearby_tables - mode) / np.maximum(gain - nearby_gain, 1e-12), (mode / 2) ** 2
    )
    # As z approaches 1, one table holds nearly all customers, and the mode counts only the other tables.
    mean = mode - np.expm1(-high)
    return np.clip(np.round(rng.normal(mean, np.sqrt(np.abs(variance)))), 1, customers)
