"""Statistics over per-artist series: least squares, backtested forecasts.

Models are fitted from sufficient statistics that Spark aggregates across the
cluster; only the small normal equations are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, label: str, features: Sequence[str]) -> tuple[list[float] | None, int]:
    """Ordinary least squares of ``label`` on ``features`` with an intercept.

    Aggregates means and spreads, then X'X and X'y of the scaled features (a
    fixed number of sums whatever the row count), and solves them on the
    driver.  Rows with a NULL value are left out.  Returns (coefficients with the
    intercept first, rows); coefficients are None when the system is singular.
    """
    y = F.col(label).cast("double")
    used = df.where(y.isNotNull())
    for f in features:
        used = used.where(F.col(f).isNotNull())
    about = used.agg(*(g(F.col(f).cast("double")).alias(f"{n}_{i}") for i, f in enumerate(features)
                       for n, g in (("mean", F.avg), ("spread", F.stddev_pop)))).first()
    means = np.array([about[f"mean_{i}"] or 0.0 for i in range(len(features))])
    spreads = np.array([about[f"spread_{i}"] or 1.0 for i in range(len(features))])
    # Centred and scaled features keep the equations well conditioned whatever their units.
    cols = [F.lit(1.0)] + [(F.col(f).cast("double") - F.lit(float(m))) / F.lit(float(s))
                           for f, m, s in zip(features, means, spreads)]
    k = len(cols)
    sums = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(cols[i] * y).alias(f"xy_{i}") for i in range(k)]
    sums.append(F.count(F.lit(1)).alias("n"))
    row = used.agg(*sums).collect()[0]
    n = int(row["n"])
    if n == 0:
        return None, 0
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    if np.linalg.matrix_rank(xtx) < k:
        return None, n
    fitted = np.linalg.solve(xtx, xty)
    slopes = fitted[1:] / spreads
    return [float(fitted[0] - slopes @ means), *map(float, slopes)], n
