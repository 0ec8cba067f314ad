"""What-if and sweep laws on the small tables, with the bundle trained on them."""

import math

from pyspark.sql import functions as F

from tabreg.plans import scoring
from tabreg.sources.tables import read_table


def test_what_if_laws(spark, small):
    rows = scoring.what_if_effects(spark, small).collect()
    sales = read_table(spark, small, "home_sales").count()
    assert {r.scenario_id for r in rows} == {
        r.scenario_id for r in read_table(spark, small, "scenarios").collect()}
    for r in rows:
        assert r.n == sales
        assert math.isclose(r.mean_change, r.mean_scenario - r.mean_base, abs_tol=1e-6)


def test_sweep_laws(spark, small):
    out = scoring.response_sweep(spark, small)
    sales = read_table(spark, small, "home_sales").count()
    sweeps = {r.sweep_id: r.steps for r in read_table(spark, small, "sweeps").collect()}
    rows = out.collect()
    assert all(r.n == sales for r in rows)
    for sid, steps in sweeps.items():
        got = sorted((r.step, r.t) for r in rows if r.sweep_id == sid)
        assert [s for s, _ in got] == list(range(steps))
        assert got[0][1] == 0.0 and got[-1][1] == 1.0


def test_scenario_that_changes_nothing_gives_zero(spark, small):
    from tabreg.operators.scoring import score_raw
    from tabreg.plans.common import raw_sales
    from tabreg.plans.training import ensure_bundle
    bundle = ensure_bundle(spark, small)
    raw = raw_sales(spark, small)
    a = score_raw(bundle, raw, ["order_no"]).agg(F.sum("predicted")).first()[0]
    b = score_raw(bundle, raw.withColumn("street", F.lit("Grvl")), ["order_no"]) \
        .agg(F.sum("predicted")).first()[0]
    assert a == b  # a field the model never uses changes nothing
