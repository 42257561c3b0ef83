"""Least squares with one-hot categorical features, solved for the minimum-norm coefficients.

With an intercept and a full one-hot block per categorical column, the design matrix is rank
deficient; among all least-squares fits this operator returns the one whose coefficients have
the smallest norm (intercept excluded, as in a centred fit).

Distributed form: one aggregation per combination of categorical levels computes the count,
sums, sums of squares and cross products of the numeric features and the target. The Gram
matrix of the full design is assembled from these cells, so the driver only ever receives one
row per combination of levels present, never the rows themselves. The p × p system is solved
on the driver by an eigen-decomposition with a relative cut-off (pseudo-inverse).
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    numeric: list[str]
    categorical: list[tuple[str, str]]          # (column, feature-name prefix)
    levels: dict[str, list[str]]                # column -> sorted levels
    intercept: float
    numeric_coef: dict[str, float]
    level_coef: dict[str, dict[str, float]] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> LinearModel:
        saved = json.loads(text)
        return cls(**saved | {"categorical": [tuple(c) for c in saved["categorical"]]})

    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for col, prefix in self.categorical:
            names += [f"{prefix}_{lev}" for lev in self.levels[col]]
        return names

    def coefficients(self) -> list[tuple[str, float]]:
        out = [(c, self.numeric_coef[c]) for c in self.numeric]
        for col, prefix in self.categorical:
            out += [(f"{prefix}_{lev}", self.level_coef[col][lev]) for lev in self.levels[col]]
        return out

    def predict(self) -> Column:
        """The prediction as a column expression (unknown or null levels add nothing)."""
        expr = F.lit(self.intercept)
        for c in self.numeric:
            expr = expr + F.lit(self.numeric_coef[c]) * F.col(c).cast("double")
        for col, _ in self.categorical:
            coef = self.level_coef[col]
            if not coef:
                continue
            mapping = F.create_map(*[x for lev, b in coef.items() for x in (F.lit(lev), F.lit(b))])
            expr = expr + F.coalesce(mapping[F.col(col)], F.lit(0.0))
        return expr


def fit_min_norm(df: DataFrame, numeric: list[str], categorical: list[tuple[str, str]],
                 target: str, train: Column, rcond: float = 1e-10) -> LinearModel:
    """Fit on rows where ``train`` is true; levels come from all rows of ``df``."""
    cats = [c for c, _ in categorical]
    m = len(numeric)
    u = [F.col(c).cast("double") for c in numeric]
    y = F.col(target).cast("double")
    aggs = [F.count("*").alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(u[i]).alias(f"su{i}") for i in range(m)]
    aggs += [F.sum(u[i] * y).alias(f"suy{i}") for i in range(m)]
    aggs += [F.sum(u[i] * u[k]).alias(f"suu{i}_{k}") for i in range(m) for k in range(i, m)]
    cells = (df.select(*numeric, *cats, target, train.alias("_train"))
             .filter(F.col(target).isNotNull())
             .groupBy("_train", *cats).agg(*aggs).collect())

    levels = {c: sorted({r[c] for r in cells if r[c] is not None}) for c in cats}
    index = {}
    pos = m
    for c in cats:
        for lev in levels[c]:
            index[(c, lev)] = pos
            pos += 1
    p = pos
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    xsum = np.zeros(p)
    n = 0.0
    ysum = 0.0
    for r in cells:
        if not r["_train"]:
            continue
        cn = float(r["n"])
        n += cn
        ysum += r["sy"]
        su = np.array([r[f"su{i}"] for i in range(m)], dtype=float)
        suu = np.zeros((m, m))
        for i in range(m):
            for k in range(i, m):
                suu[i, k] = suu[k, i] = r[f"suu{i}_{k}"]
        xtx[:m, :m] += suu
        xty[:m] += [r[f"suy{i}"] for i in range(m)]
        xsum[:m] += su
        idx = [index[(c, r[c])] for c in cats if r[c] is not None]
        for a in idx:
            xtx[:m, a] += su
            xtx[a, :m] += su
            xty[a] += r["sy"]
            xsum[a] += cn
            for b in idx:
                xtx[a, b] += cn
    if n == 0:
        raise ValueError("no training rows")
    xbar = xsum / n
    ybar = ysum / n
    cov = xtx - n * np.outer(xbar, xbar)
    rhs = xty - n * xbar * ybar
    scale = np.ones(p)
    for i in range(m):
        sd = np.sqrt(max(cov[i, i], 0.0) / n)
        scale[i] = sd if sd > 0 else 1.0
    cs = cov / np.outer(scale, scale)
    bs = rhs / scale
    w, v = np.linalg.eigh(cs)
    cut = rcond * max(float(np.max(np.abs(w))), 1e-300)
    inv = np.where(np.abs(w) > cut, 1.0 / np.where(w == 0, 1.0, w), 0.0)
    beta = (v @ (inv * (v.T @ bs))) / scale
    intercept = float(ybar - xbar @ beta)
    numeric_coef = {c: float(beta[i]) for i, c in enumerate(numeric)}
    level_coef = {c: {lev: float(beta[index[(c, lev)]]) for lev in levels[c]} for c in cats}
    return LinearModel(numeric, categorical, levels, intercept, numeric_coef, level_coef)
