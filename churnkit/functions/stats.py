"""Distribution tails as vectorised column functions.

Spark has no ``erf`` or Student-t CDF. These Pandas UDFs run on small
aggregated tables (one row per model, run or series), never per input row.
The Student-t tail uses the regularised incomplete beta function, evaluated
with Lentz's continued fraction (Numerical Recipes, section 6.4).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not np.isfinite(dof) or dof <= 0 or np.isnan(t):
        return float("nan")
    if np.isinf(t):
        return 0.0
    return regularized_beta(dof / 2.0, 0.5, dof / (dof + t * t))


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or np.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


@pandas_udf(T.DoubleType())
def _t_tail(t: pd.Series, dof: pd.Series) -> pd.Series:
    out = [student_t_two_sided(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan for a, b in zip(t, dof)]
    return pd.Series(out, dtype="float64")


@pandas_udf(T.DoubleType())
def _z_tail(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(float(v)) if pd.notna(v) else np.nan for v in z], dtype="float64")


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student-t p-value column; null where t or dof is null."""
    p = _t_tail(t.cast("double"), dof.cast("double"))
    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0), F.nanvl(p, F.lit(None).cast("double")))


def z_two_sided_p(z: Column) -> Column:
    """Two-sided standard normal p-value column; null where z is null."""
    return F.when(z.isNotNull(), F.nanvl(_z_tail(z.cast("double")), F.lit(None).cast("double")))
