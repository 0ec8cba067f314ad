"""The exact reports against their reference SQL, run by DuckDB on the same tables."""

import math

import duckdb
import pandas as pd
import pytest

from tabreg.plans import predictions


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_prediction_report_rows_match_sql(spark, small):
    got = predictions.prediction_report(spark, small).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW price_predictions AS SELECT * FROM "
                f"'{small}/price_predictions.parquet'")
    want = con.execute(predictions.REPORT_ROWS_SQL).df()
    key = ["model_name", "order_no"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in ["predicted_price", "price_lower", "price_upper", "interval_width", "error"]:
        assert [None if pd.isna(x) else int(x) for x in got[c]] == \
               [None if pd.isna(x) else int(x) for x in want[c]], c
