"""The final-forecast model on a small forecast log built here.

Pairs are checked against a brute-force reading of the log; the model is
checked on held-out targets against the persistence baseline, on data where
earlier runs carry a known, learnable bias.
"""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaprank.plans.models import final_forecast_pairs, fit_final_forecast, score, with_interaction

SCHEMA = T.StructType([T.StructField("city", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
                       T.StructField("run_ts", T.TimestampType()), T.StructField("value", T.DoubleType())])


def forecast_log(n_cities=6, n_hours=72, n_runs=5, seed=3):
    """Rows (city, hour, run, value); earlier runs overshoot by 1.5 per run ahead plus noise."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 3, 1)
    rows = []
    for c in range(n_cities):
        for h in range(n_hours):
            ts = start + dt.timedelta(hours=h)
            final = 5.0 + 3.0 * c + rng.random() * 20.0
            for k in range(n_runs):
                run = dt.datetime(2024, 2, 28, tzinfo=dt.timezone.utc) + dt.timedelta(hours=6 * k)
                ahead = n_runs - 1 - k
                value = final if ahead == 0 else final + 1.5 * ahead + rng.gauss(0.0, 0.3)
                rows.append((f"city{c}", ts, run, value))
    # A target seen by a single run only: it gives no pair.
    rows.append(("lonely", start, dt.datetime(2024, 2, 28, tzinfo=dt.timezone.utc), 9.0))
    return rows


def test_pairs_match_brute_force(spark):
    rows = forecast_log(n_cities=2, n_hours=5, n_runs=3)
    pairs = final_forecast_pairs(spark.createDataFrame(rows, SCHEMA)).collect()
    by_target = {}
    for city, ts, run, value in rows:
        by_target.setdefault((city, ts), []).append((run, value))
    want = set()
    for (city, ts), runs in by_target.items():
        runs.sort(reverse=True)
        for ahead, (run, value) in enumerate(runs):
            if ahead:
                want.add((city, ts, float(ahead), value, runs[0][1]))
    got = {(r.city, r.ts, r.runs_ahead, r.forecast, r.final) for r in pairs}
    assert got == want
    # Every pair of one target lies on one side of the split.
    sides = {}
    for r in pairs:
        sides.setdefault((r.city, r.ts), set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())


def test_model_beats_persistence_on_held_out_targets(spark):
    pairs = final_forecast_pairs(spark.createDataFrame(forecast_log(), SCHEMA), holdout=0.3)
    model = fit_final_forecast(pairs)
    got = {(r.model, r.split): r for r in score(model.transform(with_interaction(pairs))).collect()}
    test_pairs = pairs.where(F.col("split") == "test").count()
    assert got[("linear", "test")].pairs == test_pairs > 0
    assert got[("linear", "test")].rmse < 0.5
    assert got[("persistence", "test")].rmse > 1.5
