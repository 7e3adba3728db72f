"""NumPy kernels for per-series fits; Spark groups the series, each call sees one series."""

from __future__ import annotations

import math

import numpy as np


def min_norm_lstsq(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimum-norm least-squares coefficients (collinear columns allowed)."""
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return coef


def r2_score(y: np.ndarray, fitted: np.ndarray) -> float | None:
    sst = float(np.sum((y - y.mean()) ** 2))
    if sst == 0:
        return None
    return 1.0 - float(np.sum((y - fitted) ** 2)) / sst


def ridge(x: np.ndarray, y: np.ndarray, lam: float, penalize_first: bool = False) -> np.ndarray:
    """Ridge regression coefficients; the first (intercept) column is unpenalized by default."""
    p = x.shape[1]
    reg = lam * np.eye(p)
    if not penalize_first:
        reg[0, 0] = 0.0
    return np.linalg.solve(x.T @ x + reg, x.T @ y)


def fourier(t: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        cols.append(np.sin(2 * math.pi * k * t / period))
        cols.append(np.cos(2 * math.pi * k * t / period))
    return np.column_stack(cols) if cols else np.zeros((len(t), 0))


def arima_forecast(y: np.ndarray, p: int, d: int, q: int, steps: int, z: float = 1.959963984540054):
    """ARIMA(p, d, q) by the two-stage regression of Hannan and Rissanen.

    A long autoregression gives residual estimates; the ARMA coefficients then come
    from one least-squares fit on lagged values and lagged residuals.  Returns the
    level forecast and a normal interval from the psi-weights of the fitted model.
    """
    y = np.asarray(y, dtype=float)
    x = np.diff(y, n=d) if d > 0 else y.copy()
    n = len(x)
    mu = x.mean() if n else 0.0
    xc = x - mu
    long_p = min(max(p + q, 10), max(n // 3, 1))
    resid = np.zeros(n)
    if n > long_p + 1:
        a = np.column_stack([xc[long_p - i - 1:n - i - 1] for i in range(long_p)])
        phi_long = min_norm_lstsq(a, xc[long_p:])
        resid[long_p:] = xc[long_p:] - a @ phi_long
    start = max(p, q, long_p)
    if n - start <= p + q:
        phi, theta, sigma = np.zeros(p), np.zeros(q), float(np.std(xc)) if n else 0.0
    else:
        rows = np.column_stack([xc[start - i - 1:n - i - 1] for i in range(p)]
                               + [resid[start - j - 1:n - j - 1] for j in range(q)])
        coef = min_norm_lstsq(rows, xc[start:])
        phi, theta = coef[:p], coef[p:]
        e = xc[start:] - rows @ coef
        sigma = float(np.sqrt(np.mean(e ** 2)))
    hist, eps = list(xc), list(resid)
    fc = []
    for _ in range(steps):
        v = sum(phi[i] * hist[-i - 1] for i in range(p) if len(hist) > i)
        v += sum(theta[j] * eps[-j - 1] for j in range(q) if len(eps) > j)
        hist.append(v)
        eps.append(0.0)
        fc.append(v)
    diffs = np.array(fc) + mu
    level = y[-1] + np.cumsum(diffs) if d > 0 else diffs
    psi = np.zeros(steps)
    psi[0] = 1.0
    for h in range(1, steps):
        acc = theta[h - 1] if h - 1 < q else 0.0
        acc += sum(phi[i] * psi[h - i - 1] for i in range(p) if h - i - 1 >= 0)
        psi[h] = acc
    if d > 0:
        psi = np.cumsum(psi)
    se = sigma * np.sqrt(np.cumsum(psi ** 2))
    return level, level - z * se, level + z * se
