"""Row-level expressions: literals, missing values, text, rounding and the normal distribution."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = "double('NaN')"
INFINITY = "double('Infinity')"

# At this step size, the trapezoidal rule for the normal tail probability is accurate to double precision.
_STEP, _NODES = math.sqrt(0.5), 12


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [F.expr(expr) for expr in exprs]


def double(value: float) -> str:
    """Format a value as a SQL double literal, since Spark parses a bare ``0.1`` as a decimal."""
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def is_number(value: str) -> str:
    """Check that the value is neither null nor NaN."""
    return f"({value} IS NOT NULL AND NOT isnan({value}))"


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < {INFINITY})"


def nan_to_null(value: str) -> str:
    return f"nanvl({value}, NULL)"


def missing_to_zero(value: str) -> str:
    return f"coalesce({nan_to_null(value)}, 0D)"


def denoised(value: str) -> str:
    """Round to eight decimal places so that values differing only by floating-point error compare equal."""
    return f"(rint(({value}) * 1e8D) / 1e8D + 0D)"


def denoised_fixed_point(value: str) -> str:
    """Return :func:`denoised` scaled by 1e8. The sort order is the same, and whole numbers compress better."""
    return f"(rint(({value}) * 1e8D) + 0D)"


def unit_interval_bin(fraction: str, n_bins: int) -> str:
    """Assign a ratio of counts to one of ``n_bins`` equal-width bins on [0, 1]. Boundaries go to the upper bin."""
    return (
        f"IF({fraction} >= 1, {n_bins - 1}, int(floor({fraction} * {n_bins} + 1e-12D)))"
    )


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace, since ``trim`` leaves tabs and non-breaking spaces."""
    return (
        rf"regexp_replace({text}, r'\A\p{{IsWhite_Space}}+|\p{{IsWhite_Space}}+\z', '')"
    )


def normal_cdf(z: str) -> str:
    """Compute the standard normal CDF. Pass a column name, as ``z`` is repeated many times in the expression."""
    near_zero = f"0.5D + {z} * (1 - {z} * {z} / 6 + pow({z}, 4) / 40) / sqrt(2 * pi())"
    far = f"IF({z} < 0, 0D, 1D) - signum({z}) * {_normal_upper_tail(f'abs({z})')}"
    return f"CASE WHEN abs({z}) < 0.01D THEN {near_zero} WHEN abs({z}) = {INFINITY} THEN double({z} > 0) ELSE {far} END"


def normal_quantile(probability: str) -> str:
    """Invert :func:`normal_cdf`, giving ±infinity at 0 and 1. Uses Newton's method, so is too slow for large tables."""
    tail = f"least({probability}, 1 - ({probability}))"
    survival = f"(1 - {normal_cdf('x')})"
    step = f"aggregate(array(IF(x < 1, {survival}, {_normal_upper_tail('x')})), 0D, (_, q) -> ln(q / {tail}) * q)"
    root = f"aggregate(sequence(1, 8), sqrt(-2 * ln({tail})), (x, _) -> x + {step} * sqrt(2 * pi()) * exp(x * x / 2))"
    return f"(signum({probability} - 0.5D) * IF({tail} = 0, {INFINITY}, {root}))"


def _normal_upper_tail(x: str) -> str:
    """Compute P(Z > x) for x > 0 using the trapezoidal rule with pole correction (Chiarella and Reichel, 1968)."""
    squares = [(node * _STEP) ** 2 for node in range(1, _NODES + 1)]
    terms = " + ".join(
        f"{double(math.exp(-square / 2))} / ({x} * {x} + {double(square)})"
        for square in squares
    )
    pole = double(2 * math.pi / _STEP)
    total = f"{double(_STEP / math.pi)} * exp(-{x} * {x} / 2) * (0.5D * pow({x}, -1) + {x} * ({terms}))"
    return f"({total} - IF({x} < {pole}, pow(expm1({pole} * {x}), -1), 0D))"
