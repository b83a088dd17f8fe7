"""Rates of groups, shrunk towards a beta prior that is fitted to all groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR_ROWS = 10.0  # weight of the prior where groups cannot tell it
MAX_PRIOR_ROWS = 1000.0


def beta_prior(groups: DataFrame, rows: str, hits: str) -> tuple[float, float]:
    """Mean and weight (in rows) of the prior for one row per group with its number of
    ``rows`` and the sum of their ``hits``, each between 0 and 1.

    The mean is the overall rate. The weight follows by the method of moments from how
    far the groups' rates scatter beyond what their sizes explain.
    """
    total = groups.agg(F.sum(rows).alias("n"), F.sum(hits).alias("h"), F.count(F.lit(1)).alias("k")).first()
    mean = float(total["h"] or 0) / (total["n"] or 1)
    noise = mean * (1 - mean)
    if total["k"] < 2 or noise <= 0:
        return mean, PRIOR_ROWS
    spread = groups.agg(
        F.sum(F.col(rows) * F.pow(F.col(hits) / F.col(rows) - mean, 2)).alias("between"),
        F.sum(F.pow(rows, 2)).alias("squares"),
    ).first()
    variance = (spread["between"] - (total["k"] - 1) * noise) / (total["n"] - spread["squares"] / total["n"])
    if variance <= 0:
        return mean, MAX_PRIOR_ROWS
    return mean, min(max(noise / variance - 1, 1.0), MAX_PRIOR_ROWS)
