"""Correlation and significance expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson_r(x, y) -> Column:
    """Pearson's r over rows where both are non-null, as an aggregate.

    NULL for fewer than two pairs or a constant side (Spark's ``corr`` would
    raise on the division instead). Centred sums keep a constant series at
    exactly zero spread.
    """
    x, y = _col(x), _col(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return clip_unit(r)


def clip_unit(r) -> Column:
    """Clip rounding spill to [-1, 1]; NULL stays NULL (greatest and least skip NULLs)."""
    r = _col(r)
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def pair_count(x, y) -> Column:
    """Number of rows where both are non-null, as an aggregate."""
    return F.regr_count(_col(y), _col(x))


# Terms of the continued fraction; it settles in far fewer for daily series.
FRACTION_TERMS = 400
# Factors split off the gamma quotient before its series is used.
GAMMA_SHIFT = 20


def _beta_fraction(a, b, x) -> Column:
    """Continued fraction 1 / (1 + t1 / (1 + t2 / ...)) of the incomplete beta function."""
    def term(i):
        m = F.floor(i / 2).cast("double")
        even = m * (b - m) / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) / ((a + 2 * m) * (a + 2 * m + 1))
        return x * F.when(i % 2 == 0, even).otherwise(odd)

    # Numerators and denominators of successive fractions follow one recurrence,
    # scaled at every step so that neither runs out of range.
    def step(s, t):
        size = F.greatest(F.abs(s["p"]), F.abs(s["q"]))
        return F.struct(((s["p"] + t * s["p0"]) / size).alias("p"), (s["p"] / size).alias("p0"),
                        ((s["q"] + t * s["q0"]) / size).alias("q"), (s["q"] / size).alias("q0"))

    one, zero = F.lit(1.0), F.lit(0.0)
    start = F.struct(one.alias("p"), one.alias("p0"), one.alias("q"), zero.alias("q0"))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.lit(FRACTION_TERMS)), term), start, step, lambda s: s["q"] / s["p"])


def _log_gamma_quotient(a) -> Column:
    """ln(gamma(a + 1/2) / gamma(a)), by Stirling's series after a few exact factors."""
    z = a + GAMMA_SHIFT
    series = F.log(z) / 2 - 1 / (8 * z) + 1 / (192 * F.pow(z, 3)) - 1 / (640 * F.pow(z, 5))
    return F.aggregate(F.sequence(F.lit(0), F.lit(GAMMA_SHIFT - 1)), series,
                       lambda total, j: total + F.log((a + j) / (a + j + 0.5)))


def pearson_p_value(r, n) -> Column:
    """Two-sided p-value of Pearson's r under Student's t with n - 2 degrees of freedom.

    p = I_{1 - r^2}((n - 2) / 2, 1/2), the regularised incomplete beta function.
    NULL when r is NULL or n < 3; r of 1 or -1 gives 0. Meant for aggregated
    rows, one per group.
    """
    r, n = _col(r), _col(n).cast("double")
    x = 1 - r * r
    a = (n - 2) / 2
    # The fraction converges fast on one side only; the other one follows by symmetry.
    side = F.when(x < (a + 1) / (a + 2.5), F.struct(F.lit(True).alias("direct"), a.alias("a"), F.lit(0.5).alias("b"), x.alias("x"))
                  ).otherwise(F.struct(F.lit(False).alias("direct"), F.lit(0.5).alias("a"), a.alias("b"), (1 - x).alias("x")))

    def tail(s) -> Column:
        own = F.when(s["direct"], s["a"]).otherwise(s["b"])
        front = F.exp(_log_gamma_quotient(own) - math.log(math.pi) / 2 + s["a"] * F.log(s["x"]) + s["b"] * F.log(1 - s["x"]))
        p = front * _beta_fraction(s["a"], s["b"], s["x"]) / s["a"]
        return F.when(s["direct"], p).otherwise(1 - p)

    # As an element of an array, ``side`` is worked out once and not in every term.
    return (F.when(r.isNull() | (n < 3), F.lit(None).cast("double")).when(x <= 0, 0.0).when(x >= 1, 1.0)
            .otherwise(F.get(F.transform(F.array(side), tail), F.lit(0))))


def softmax_probabilities(logits) -> Column:
    """Softmax of a logits array, the top logit subtracted first so no exp overflows."""
    lg = _col(logits)
    top = F.array_max(lg)
    ex = F.transform(lg, lambda x: F.exp(x - top))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / total)


def label_probabilities(logits, labels) -> Column:
    """A label-to-probability map from logits in the model's label order."""
    return F.map_from_arrays(_col(labels), softmax_probabilities(logits))


def softmax_confidence(logits) -> Column:
    """The largest softmax probability: the model's confidence in its label."""
    return F.array_max(softmax_probabilities(logits))
