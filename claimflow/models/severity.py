"""A multiplicative model of mean transaction values, fitted by the method of marginal totals.

The cells, one per type, direction and year, stay in Spark. Only the three factor vectors are collected
to the driver. Each iteration rescales the factors one dimension at a time to match the actual totals,
and Anderson acceleration (Walker and Ni, 2011) greatly reduces the number of iterations.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    exp,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    year,
)

from claimflow.schemas import TRANSACTION_CLASS
from claimflow.sources.parquet import materialize

FACTORS = [*TRANSACTION_CLASS, "business_year"]

_TOLERANCE = 1e-11
_ACCELERATION_HISTORY_SIZE = 12


def build_severity_table(ledger: DataFrame) -> DataFrame:
    """Return each cell's actual mean and fitted mean, a product of factors that reproduces every marginal total."""
    mean = F.sum("conformed_value").cast("double") / count("*")
    cells = materialize(
        ledger.filter((col("conformed_value") > 0) & isnotnull("business_date"))
        .groupBy(*TRANSACTION_CLASS, year("business_date").alias("business_year"))
        .agg(count("*").alias("row_count"), mean.alias("actual_mean"))
    )
    levels = array(
        *[concat_ws("=", lit(name), col(name).cast("string")) for name in FACTORS]
    )
    by_level = cells.withColumn("level", explode(levels)).groupBy("level")
    actual_totals = dict(
        sorted(by_level.agg(F.sum(col("row_count") * col("actual_mean"))).collect())
    )
    if not actual_totals:
        return cells.withColumn("fitted_mean", col("actual_mean"))
    level_index = {level: index for index, level in enumerate(actual_totals)}

    def fitted_mean(log_factors: np.ndarray) -> Column:
        log_factor_map = map_from_arrays(lit(list(level_index)), lit(log_factors))
        return exp(
            reduce(add, [log_factor_map[levels[dim]] for dim in range(len(FACTORS))])
        )

    def update_factors(log_factors: np.ndarray) -> np.ndarray:
        log_factors = log_factors.copy()
        for dim in range(len(FACTORS)):
            fitted_totals = cells.groupBy(levels[dim]).agg(
                F.sum(col("row_count") * fitted_mean(log_factors))
            )
            for level, fitted_total in fitted_totals.collect():
                log_factors[level_index[level]] += np.log(
                    actual_totals[level] / np.float64(fitted_total)
                )
        return log_factors

    return cells.withColumn(
        "fitted_mean",
        fitted_mean(_solve_fixed_point(update_factors, np.zeros(len(level_index)))),
    )


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray], initial_guess: np.ndarray
) -> np.ndarray:
    """Iterate ``update_fn`` to convergence, accepting an accelerated step only if it reduces the residual norm."""
    results = [update_fn(initial_guess)]
    residuals = [results[0] - initial_guess]
    while np.abs(residuals[-1]).max() > _TOLERANCE:
        guess = results[-1]
        if len(results) > 1:
            weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1])[0]
            guess = guess - weights @ np.diff(results, axis=0)
        with np.errstate(all="ignore"):
            result = update_fn(guess)
        if len(results) > 1 and not np.linalg.norm(result - guess) < np.linalg.norm(
            residuals[-1]
        ):
            results, residuals = results[-1:], residuals[-1:]
        else:
            results = [*results, result][-_ACCELERATION_HISTORY_SIZE:]
            residuals = [*residuals, result - guess][-_ACCELERATION_HISTORY_SIZE:]
    return results[-1]
