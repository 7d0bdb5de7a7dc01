"""Link prediction for accounts that are two hops apart.

All features are coarsely bucketed, so Spark aggregates any number of candidates into a contingency
table of a few thousand cells. Fitting a logistic regression to those cells is equivalent to fitting
it to all candidates, and the model scores them with a native column expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkfield.frames import collect_small
from linkfield.operators.degrees import degrees
from linkfield.operators.skew import LookupTable, tune_shuffle_partitions
from linkfield.operators.two_steps import IS_EDGE, TwoHopIndex
from linkfield.session import bind_to_session
from linkfield.sources.edges import reverse_edges
from linkfield.storage.scratch import releasing_scratch

# Categorical features with values from 0 to 63, one-hot encoded so that each value has its own weight.
CLASS_FEATURES = ("follows_back", "popularity", "activity")
CLASSES = 64
# Bit flags in a pair's ``marks`` column, in addition to IS_EDGE.
FOLLOWS_BACK, WAS_FOLLOWED = 2, 4
# Endpoint features are packed into ``marks`` at these bit offsets to avoid a join on the pairs.
POPULARITY_BIT, ACTIVITY_BIT = 3, 9
# Assumed number of pairs per edge, used to size partitions.
PAIRS_PER_EDGE = 2

RIDGE = 2.0
CONVERGENCE_TOLERANCE = 1e-8


def score_candidates(rows: DataFrame, observed: DataFrame) -> DataFrame:
    """Return ``src, dst, paths, score`` for all pairs that are two hops apart but not yet an edge.

    ``observed`` holds the new follows used as positive labels. The score is the probability of being among
    them, given the path count, whether dst follows src, dst's in-degree and src's out-degree.
    """
    candidates = bind_to_session(
        rows.sparkSession,
        _build_candidates(
            tune_shuffle_partitions(rows, PAIRS_PER_EDGE * rows.count()), observed
        ),
    )
    log_paths = F.expr("round(4 * ln(paths)) / 4 AS log_paths")
    cell_counts = candidates.groupBy(log_paths, *CLASS_FEATURES).agg(
        F.count("*").alias("candidates"), F.count_if("was_followed").alias("follows")
    )
    log_odds = _fit_log_odds(sorted(collect_small(cell_counts)))
    return candidates.select(
        "src", "dst", "paths", (1 / (1 + F.exp(-log_odds))).alias("score")
    )


@releasing_scratch
def _build_candidates(rows: DataFrame, observed: DataFrame) -> DataFrame:
    """Build the candidate pairs with features and labels, saved for reuse in fitting and scoring."""
    index = TwoHopIndex(rows)
    accounts = degrees(index.edges()).selectExpr(
        *("account_id", "in_degree"),
        f"shiftleft(int(log2(out_degree)), {ACTIVITY_BIT}) AS as_src",
        f"shiftleft(int(log2(in_degree)), {POPULARITY_BIT}) AS as_dst",
    )
    flags = reverse_edges(index.edges()).withColumn("marks", F.lit(FOLLOWS_BACK))
    flags = flags.union(observed.selectExpr("src", "dst", str(WAS_FOLLOWED)).distinct())
    pairs = index.pairs(
        flags, accounts=LookupTable(accounts, "account_id", weight="in_degree")
    )
    return pairs.filter(
        f"src != dst AND paths > 0 AND marks & {IS_EDGE} = 0"
    ).selectExpr(
        *("src", "dst", "paths"),
        f"shiftright(marks, {POPULARITY_BIT}) % {CLASSES} AS popularity",
        f"shiftright(marks, {ACTIVITY_BIT}) AS activity",
        f"int(marks & {FOLLOWS_BACK} > 0) AS follows_back",
        f"marks & {WAS_FOLLOWED} > 0 AS was_followed",
    )


def _fit_log_odds(cell_counts: list[Row]) -> Column:
    """Fit an expression for the log odds of a follow. Categorical features are used only if they improve the AIC."""
    if not any(cell["follows"] for cell in cell_counts):
        return F.log("paths") - float(
            np.log1p(sum(cell["candidates"] for cell in cell_counts))
        )
    table = np.array(cell_counts, dtype=np.float64)
    trials, successes = table[:, -2], table[:, -1]
    base_features = np.column_stack([np.ones(len(table)), table[:, 0]])
    one_hot_features = [
        np.eye(CLASSES)[categories.astype(int)] for categories in table[:, 1:-2].T
    ]
    base_weights, base_loss = _fit_logistic_regression(base_features, trials, successes)
    full_weights, full_loss = _fit_logistic_regression(
        np.hstack([base_features, *one_hot_features]), trials, successes
    )

    # Akaike information criterion (AIC): the log likelihood must improve by more than one per extra weight in use.
    use_full_model = (
        base_loss - full_loss > np.hstack(one_hot_features).any(axis=0).sum()
    )
    intercept, slope, *category_weights = (
        full_weights if use_full_model else base_weights
    ).tolist()
    log_odds = intercept + slope * F.log("paths")
    for name, weights in zip(
        CLASS_FEATURES, np.reshape(category_weights, (-1, CLASSES))
    ):
        log_odds += F.expr(
            f"array({', '.join(f'{w!r}D' for w in weights.tolist())})[{name}]"
        )
    return log_odds


def _fit_logistic_regression(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression to binomial counts by Newton's method. Return the weights and log loss."""
    penalty = np.full(design.shape[1], RIDGE)
    penalty[0] = 1e-6

    def compute_loss(weights: np.ndarray, ridge: float = 1.0) -> float:
        log_odds = design @ weights
        return (
            trials @ np.logaddexp(0, log_odds)
            - successes @ log_odds
            + ridge * penalty @ weights**2 / 2
        )

    weights, step = np.zeros(design.shape[1]), np.ones(design.shape[1])
    while np.abs(step).max() > CONVERGENCE_TOLERANCE:
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (trials * probability - successes) + penalty * weights
        hessian = (
            design.T * (trials * probability * (1 - probability))
        ) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        # Backtracking line search: the loss is convex, so steps that never increase it converge.
        while np.abs(step).max() > CONVERGENCE_TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        weights -= step
    return weights, float(compute_loss(weights, ridge=0.0))
