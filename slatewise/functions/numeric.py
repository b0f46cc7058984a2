"""Numeric helpers: exact integer division, deterministic random numbers and the inverse error function."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator coefficients, highest power first, of the three rational approximations to the
# normal quantile in Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)

_RANDOM_BITS = 53


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(count: Column | str) -> Column:
    return F.coalesce(count, F.lit(0))


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys.

    Unlike ``rand``, it is stable across task retries, repartitioning and changes in row order.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *keys), 64 - _RANDOM_BITS
    ) / float(2**_RANDOM_BITS)


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def _evaluate_rational(coefficients: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (
        F.aggregate(
            F.lit(list(polynomial)), F.lit(0.0), lambda acc, coeff: acc * x + coeff
        )
        for polynomial in coefficients
    )
    return numerator / denominator


def erfinv(x: Column) -> Column:
    """Compute the inverse error function on (-1, 1), accurate to about 1e-15."""
    half_x = x / 2.0
    tail_arg = F.sqrt(-F.log((1.0 - F.abs(x)) / 2.0))
    quantile = (
        F.when(
            F.abs(half_x) <= 0.425,
            half_x * _evaluate_rational(_CENTRAL_COEFFS, 0.180625 - half_x * half_x),
        )
        .when(
            tail_arg <= 5.0,
            F.signum(x) * _evaluate_rational(_NEAR_TAIL_COEFFS, tail_arg - 1.6),
        )
        .otherwise(F.signum(x) * _evaluate_rational(_FAR_TAIL_COEFFS, tail_arg - 5.0))
    )
    return quantile / math.sqrt(2.0)
