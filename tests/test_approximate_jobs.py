"""Approximate jobs stay within their error bounds of values worked out from the rows in plain Python."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from featurescreen.plans import jobs
from featurescreen.sources.tables import read_table


def columns(df, names, missing=()):
    """Each column's values as sorted floats, without nulls, NaN and the given values."""
    rows = df.select(*[F.col(n).cast("double").alias(n) for n in names]).collect()
    return {n: sorted(r[n] for r in rows if r[n] is not None and not math.isnan(r[n]) and r[n] not in missing) for n in names}, len(rows)


def rank_error(values, found, share):
    """How far the ranks that ``found`` takes in ``values`` are from ``share`` of them."""
    low, high = (side(values, found) / len(values) for side in (bisect.bisect_left, bisect.bisect_right))
    return max(low - share, share - high, 0)


def test_approximate_bins_hold_equal_shares(spark, small_dir):
    found = {r["feature"]: r for r in jobs.approx_equal_freq_bins(spark, small_dir).collect()}
    values, _ = columns(read_table(spark, small_dir, "loan_apps").where("target in (0, 1)"), list(found), missing=[-9999.0])
    for name, r in found.items():
        cuts, own = r["cuts"], values[name]
        assert r["n_bins"] == len(cuts) + 1 and cuts == sorted(set(cuts))
        if len(set(own)) <= 10:
            assert cuts == sorted(set(own))[:-1]
            continue
        for k in range(1, 10):
            # Each tenth ends at a cut, unless it ends in the largest value, which is no cut.
            assert min(rank_error(own, c, k / 10) for c in [*cuts, own[-1]]) <= 0.002 + 1 / len(own)


def test_approximate_profile_matches_the_rows(spark, small_dir):
    found = {r["feature"]: r for r in jobs.approx_column_profile(spark, small_dir).collect() if r["min"] is not None}
    values, n_rows = columns(read_table(spark, small_dir, "loan_apps"), list(found))
    assert len(found) > 20
    for name, r in found.items():
        own = values[name]
        assert (r["n_rows"], r["n_missing"], r["min"], r["max"]) == (n_rows, n_rows - len(own), own[0], own[-1])
        assert r["mean"] == pytest.approx(math.fsum(own) / len(own), rel=1e-9)
        assert r["n_unique"] == pytest.approx(len(set(own)), rel=0.1, abs=1)
        for share, q in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
            assert rank_error(own, r[q], share) <= 0.002 + 1 / len(own)


def test_approximate_gains_count_the_rows_of_each_band(spark, small_dir):
    found = jobs.approx_gains_table(spark, small_dir).collect()
    for dataset, table in (("train", "loan_apps"), ("oot", "oot_apps")):
        rows = read_table(spark, small_dir, table).where("target in (0, 1) and policy_score is not null and not isnan(policy_score)")
        scored = [(float(r[0]), r[1]) for r in rows.select("policy_score", "target").collect()]
        bands = sorted((r for r in found if r["dataset"] == dataset), key=lambda r: r["band"])
        assert sum(b["n"] for b in bands) == len(scored) and sum(b["n_pos"] for b in bands) == sum(t for _, t in scored)
        for b in bands:
            own = [t for s, t in scored if b["min_score"] <= s <= b["max_score"]]
            assert (b["n"], b["n_pos"]) == (len(own), sum(own))
            assert b["precision"] == pytest.approx(sum(own) / len(own))
        assert all(a["min_score"] > b["max_score"] for a, b in zip(bands, bands[1:]))


def test_monthly_quantiles_match_the_rows(spark, small_dir):
    found = jobs.monthly_feature_quantiles(spark, small_dir).where("feature = 'loan_amount'").collect()
    both = [read_table(spark, small_dir, t).select(F.date_format("applied_at", "yyyy-MM").alias("m"), F.col("loan_amount").cast("double")) for t in ("loan_apps", "oot_apps")]
    months = {}
    for m, v in both[0].union(both[1]).collect():
        months.setdefault(m, []).append(v)
    assert len(found) == len(months)
    for r in found:
        values = months[r["month"].strftime("%Y-%m")]
        own = sorted(v for v in values if v is not None and not math.isnan(v))
        assert (r["n_rows"], r["n_missing"], r["min"], r["max"]) == (len(values), len(values) - len(own), own[0], own[-1])
        assert rank_error(own, r["median"], 0.5) <= 0.01 + 1 / len(own)
