"""Gibbs sampling step for table counts in the Pitman-Yor Chinese restaurant process.

A restaurant with T tables has weight (strength | discount)_T, the expectation of (discount * g)^T over
an auxiliary gamma variable g. Given g and the parent's probabilities, the dishes are independent: c
customers of a dish occupy t tables with weight S(c, t) * rate^t. Here S is a generalised Stirling number,
the total weight of all such seating arrangements, and rate = discount * g * the parent's probability.
See Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006, and Buntine and Hutter,
"A Bayesian view of the Poisson-Dirichlet process", 2012.
"""

from functools import cache

import numpy as np

# A dish's customers are split into blocks of this size, which share its rate. No table spans two blocks,
# so sampling a dish with a billion customers costs no more than sampling two blocks.
ROOM = 256

_DISH_BATCH_SIZE = 4096


def sample_new_table_factor(
    table_counts: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the factor ``discount * g`` for each restaurant, given its table count."""
    return discount * rng.standard_gamma(strength / discount + table_counts)


def sample_table_counts(
    customer_counts: np.ndarray,
    rate: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of occupied tables for each dish, given its customer count and rate."""
    full_blocks, remainder = np.divmod(customer_counts.astype(np.int64), ROOM)
    log_rate = np.log(np.maximum(rate / customer_counts, np.finfo(float).tiny))
    table_counts = np.zeros(len(customer_counts), np.int64)

    def compute_probs(
        indices: np.ndarray, block_sizes: np.ndarray, max_tables: int
    ) -> np.ndarray:
        counts = np.arange(1, max_tables + 1)
        weights = _log_stirling(discount)[block_sizes, 1 : max_tables + 1] + np.outer(
            log_rate[indices] + np.log(block_sizes), counts
        )
        weights = np.exp(weights - weights.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)

    for max_tables in 1 << np.arange(ROOM.bit_length()):
        for indices in _split_into_batches(
            (remainder > max_tables // 2) & (remainder <= max_tables)
        ):
            cdf_below_draw = compute_probs(
                indices, remainder[indices], max_tables
            ).cumsum(axis=1) < rng.random((len(indices), 1))
            table_counts[indices] = np.minimum(
                1 + cdf_below_draw.sum(axis=1), remainder[indices]
            )
    for indices in _split_into_batches(full_blocks > 0):
        blocks_by_table_count = rng.multinomial(
            full_blocks[indices],
            compute_probs(indices, np.full(len(indices), ROOM), ROOM),
        )
        table_counts[indices] += blocks_by_table_count @ np.arange(1, ROOM + 1)
    return table_counts


def _split_into_batches(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + _DISH_BATCH_SIZE]
        for start in range(0, len(indices), _DISH_BATCH_SIZE)
    ]


@cache
def _log_stirling(discount: float) -> np.ndarray:
    """Tabulate log S(c, t) using the recurrence S(c, t) = S(c - 1, t - 1) + (c - 1 - discount * t) * S(c - 1, t)."""
    log_s = np.full((ROOM + 1, ROOM + 1), -np.inf)
    np.fill_diagonal(log_s, 0.0)
    for num_customers in range(1, ROOM):
        table_counts = np.arange(1, num_customers + 1)
        existing_table_term = log_s[num_customers, table_counts] + np.log(
            num_customers - discount * table_counts
        )
        log_s[num_customers + 1, table_counts] = np.logaddexp(
            log_s[num_customers, table_counts - 1], existing_table_term
        )
    return log_s
