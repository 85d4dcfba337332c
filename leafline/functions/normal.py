"""Standard normal quantile and distribution functions, vectorized with NumPy.

Spark SQL has no inverse normal function, so the quantile transform evaluates
these inside Arrow-batched pandas UDFs.  The quantile function is Wichura's
algorithm AS 241 (PPND16, Applied Statistics 37, 1988), accurate to about
1e-16; the distribution function uses the complementary error function.
"""

from __future__ import annotations

import math

import numpy as np

# AS 241 (PPND16) rational-approximation coefficients, lowest degree first.
_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
      1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
      3.3430575583588128105e4, 2.5090809287301226727e3)
_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
      5.2264952788528545610e3)
_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
      3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
      2.27238449892691845833e-2, 7.74545014278341407640e-4)
_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4,
      1.05075007164441684324e-9)
_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
      2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
      2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7,
      2.04426310338993978564e-15)

# Scores are clipped to the quantile of 1 - 1e-7, as the transform specifies.
BOUND = 1e-7


def _poly(coef: tuple[float, ...], x: np.ndarray) -> np.ndarray:
    out = np.full_like(x, coef[-1])
    for c in reversed(coef[:-1]):
        out = out * x + c
    return out


def norm_ppf(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF; -inf at 0, +inf at 1, NaN outside [0, 1]."""
    p = np.asarray(p, dtype=np.float64)
    q = p - 0.5
    out = np.empty_like(p)
    central = np.abs(q) <= 0.425
    if central.any():
        qc = q[central]
        r = 0.180625 - qc * qc
        out[central] = qc * _poly(_A, r) / _poly(_B, r)
    tail = ~central
    if tail.any():
        qt = q[tail]
        with np.errstate(divide="ignore", invalid="ignore"):
            r = np.minimum(p[tail], 1.0 - p[tail])
            r = np.sqrt(-np.log(r))
        near = r <= 5.0
        x = np.empty_like(r)
        rn = r[near] - 1.6
        x[near] = _poly(_C, rn) / _poly(_D, rn)
        rf = r[~near] - 5.0
        with np.errstate(invalid="ignore"):
            x[~near] = _poly(_E, rf) / _poly(_F, rf)
        x = np.where(np.isinf(r), np.inf, x)
        out[tail] = np.where(qt < 0, -x, x)
    out[(p < 0) | (p > 1) | np.isnan(p)] = np.nan
    return out


_erfc = np.frompyfunc(math.erfc, 1, 1)


def norm_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF, 0.5 * erfc(-x / sqrt(2))."""
    x = np.asarray(x, dtype=np.float64)
    return 0.5 * _erfc(-x / math.sqrt(2.0)).astype(np.float64)


# Symmetric clip for normal scores: -ppf(1e-7 - eps) with eps the double spacing
# at 1.0, i.e. 5.199337582605575.
SCORE_LIMIT = -float(norm_ppf(np.array([BOUND - np.spacing(1.0)]))[0])
