"""Bucketed exact percentiles against a brute-force computation."""

import random

import pytest

from pingframe.operators.percentiles import exact_percentiles


def brute(values, q):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    pos = (len(v) - 1) * q
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1) if pos > lo else lo
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("q,width", [(0.01, 1.0), (0.5, 0.25), (0.99, 1000.0)])
def test_matches_brute_force(spark, q, width):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        n = 2000 if g == "hot" else rng.randint(1, 40)
        for _ in range(n):
            x = rng.choice([None, round(rng.uniform(-50, 500), 2), float(rng.randint(0, 3))])
            rows.append((g, x))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r.g: r.p for r in exact_percentiles(df, ["g"], {"m": "x"}, q, {"m": "p"},
                                               {"m": width}).collect()}
    groups = {g for g, _ in rows}
    assert set(out) == groups
    for g in groups:
        want = brute([x for k, x in rows if k == g], q)
        assert (out[g] is None and want is None) or out[g] == pytest.approx(want)
