"""Model-backed queries on sf0.01: the laws their results must satisfy."""

from __future__ import annotations

import numpy as np
import pytest
from platewise.sources.tables import Tables


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def _newton_logistic(x, y, c=1.0):
    """Brute-force fit of c·Σ log-loss + ½·w² (intercept not penalised) by Newton's method."""
    X = np.column_stack([np.ones_like(x), x])
    beta = np.zeros(2)
    pen = np.diag([0.0, 1.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = c * X.T @ (p - y) + pen @ beta
        hess = c * (X.T * (p * (1 - p))) @ X + pen
        beta = beta - np.linalg.solve(hess, grad)
    return beta


def test_high_ticket_logistic_matches_newton(spark, base):
    from platewise.plans import ticket_logistic

    days = ticket_logistic.labelled_days(Tables(spark, base).ventas)
    intercept, coef = ticket_logistic.fit_high_ticket(days)
    pdf = days.toPandas()
    train = pdf[~pdf.en_test & pdf.alto_real.notna()]
    b0, b1 = _newton_logistic(train.num_clientes.to_numpy(float),
                              train.alto_real.to_numpy(float))
    assert intercept == pytest.approx(b0, rel=1e-4, abs=1e-6)
    assert coef == pytest.approx(b1, rel=1e-4, abs=1e-8)
    out = ticket_logistic.probability_table(days, intercept, coef).toPandas()
    assert len(out) == len(pdf)
    expect = 1 / (1 + np.exp(-(b0 + b1 * out.num_clientes.to_numpy(float))))
    assert np.allclose(out.prob_alto, expect, rtol=1e-4, atol=1e-7)
    assert (out.alto_pred == (out.prob_alto > 0.5)).all()
    assert 0.1 < out.en_test.mean() < 0.3


def test_high_ticket_logistic_on_hand_made_rows(spark):
    from platewise.plans import ticket_logistic

    # Made-up daily rows for the test; one has no label and must be left out of the fit.
    rows = [(i, "local" if i % 2 else "pension", n, 10.0 + n, lab, False)
            for i, (n, lab) in enumerate([(1, False), (2, False), (3, False), (4, True),
                                          (5, False), (6, True), (7, True), (8, True),
                                          (9, None)])]
    days = spark.createDataFrame(rows, "fecha int, modalidad string, num_clientes long, "
                                       "ticket_promedio double, alto_real boolean, "
                                       "en_test boolean")
    intercept, coef = ticket_logistic.fit_high_ticket(days)
    x = np.arange(1, 9, dtype=float)
    y = np.array([0, 0, 0, 1, 0, 1, 1, 1], dtype=float)
    b0, b1 = _newton_logistic(x, y)
    assert (intercept, coef) == (pytest.approx(b0, rel=1e-5), pytest.approx(b1, rel=1e-5))
    out = ticket_logistic.probability_table(days, intercept, coef).toPandas()
    assert len(out) == 9 and out.prob_alto.is_monotonic_increasing
