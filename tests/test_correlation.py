"""Co-moments keep their digits for large means, and need no second look at such columns or at constants."""

from __future__ import annotations

import numpy as np

from featurescreen.operators import correlation


def test_large_means_and_constants(monkeypatch):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=500) + 1e7, rng.normal(size=500), np.full(500, 6.1)])
    x[::7, 1] = np.nan
    calls = []
    nonzero = np.nonzero
    monkeypatch.setattr(correlation.np, "nonzero", lambda a: calls.append(int(np.sum(a))) or nonzero(a))
    n, mean_x, _, sq_x, sq_y, cross = correlation.comoments(x, x)
    assert calls == [0]
    both = ~np.isnan(x[:, 1])
    assert n[0, 1] == both.sum() and np.isclose(mean_x[0, 1], x[both, 0].mean(), rtol=1e-14)
    assert np.isclose(cross[0, 1] / np.sqrt(sq_x[0, 1] * sq_y[0, 1]), np.corrcoef(x[both, :2].T)[0, 1], rtol=1e-9)
    assert sq_x[2, 0] == 0 and mean_x[2, 0] == 6.1
