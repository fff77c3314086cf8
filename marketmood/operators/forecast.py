"""Linear forecasts that are refitted as time passes, each on the past only.

A ridge regression needs nothing of its training rows but the sums of the
products of their columns. These are summed once per period, in one aggregate;
the model of a period is solved from the sums of all periods before it. So a
model per period costs no further pass over the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weights are drawn towards 0 as if by so many rows that show no effect.
PRIOR_ROWS = 1000.0


def ridge_weights(products: np.ndarray, used: list[int]) -> np.ndarray:
    """Weights of the columns ``used`` for the last column, 0 for all others.

    ``products`` is the matrix of summed products of every two columns. Columns
    are brought to one scale first, so their units don't matter.
    """
    weights = np.zeros(len(products) - 1)
    size = np.sqrt(products.diagonal())
    used = [i for i in used if size[i] > 0]
    if used:
        scale = size[used] / np.sqrt(products[0, 0])
        within = products[np.ix_(used, used)] / np.outer(scale, scale)
        weights[used] = np.linalg.solve(within + PRIOR_ROWS * np.eye(len(used)), products[used, -1] / scale) / scale
    return weights


def weights_by_period(rows: DataFrame, features: str, target: str, known: str, periods: list,
                      models: dict[str, list[int]]) -> DataFrame:
    """``period`` and, per name in ``models``, the weights of a model fitted before that period.

    ``features`` is an array column that begins with 1.0, without nulls. ``known``
    is the period in which a row's ``target`` became known: the row trains
    the models of later periods only. A model sees the features at its listed
    positions. Without earlier rows all weights are 0.
    """
    values = F.concat(features, F.array(target))
    products = F.flatten(F.transform(values, lambda a: F.transform(values, lambda b: a * b)))
    # One row per period of the calendar.
    sums = (rows.filter(F.col(target).isNotNull()).groupBy(F.col(known).alias("known"))
            .agg(vector_to_array(Summarizer.sum(array_to_vector(products))).alias("products")).collect())
    width = 1 + max(i for used in models.values() for i in used)
    fitted = []
    for period in periods:
        past = [np.array(r["products"]) for r in sums if r["known"] < period]
        total = sum(past).reshape(width + 1, width + 1) if past else np.zeros((width + 1, width + 1))
        fitted.append((period, *[ridge_weights(total, used).tolist() for used in models.values()]))
    schema = ", ".join(["period date", *[f"{name} array<double>" for name in models]])
    return rows.sparkSession.createDataFrame(fitted, schema)


def weighted_sum(features: str, weights: str) -> Column:
    """The forecast of a linear model for one row."""
    return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
