"""The frame that price models are fitted on: stored once, never held in memory whole."""

import pytest
from pyspark.sql import functions as F

from tabreg.plans import common, training
from tabreg.session import spread
from sale_rows import frame, row


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    """Made-up sales; the price follows the living area, and every ninth garage year is missing."""
    rows = [row(i, gr_liv_area=900 + 7 * (i % 83), garage_yr_blt=None if i % 9 == 0 else 1950 + i % 50,
                sale_price=90_000 + 700 * (i % 83) + i) for i in range(300)]
    path = tmp_path_factory.mktemp("sales")
    frame(spark, rows).write.parquet(f"{path}/home_sales.parquet")
    return str(path)


def test_stored_frame_equals_the_direct_one(spark, sales):
    featured = common.prepare_sales(spark, sales).featured
    stored, direct = common.stored_frame(featured), common.model_frame(featured, complete_only=False)
    assert stored.dtypes == direct.dtypes
    assert stored.exceptAll(direct).count() == direct.exceptAll(stored).count() == 0
    filled, means = common.filled_frame(featured)
    assert filled.where(F.exists("x", lambda v: v.isNull())).count() == 0 and len(means) == len(filled.first()["x"])


def test_fits_read_stored_rows_and_cache_none(spark, sales, monkeypatch):
    def refuse(frame):
        raise AssertionError("a cached partition of features is many times the size of its records")

    prep = common.prepare_sales(spark, sales)
    monkeypatch.setattr(type(prep.featured), "cache", refuse)
    rows, bundle = training.fit_price_models(prep)
    assert len(rows) == 4 and bundle.metrics["r2"] > 0.9


def test_a_large_single_file_is_dealt_to_more_tasks_than_cores(spark, tmp_path):
    path = f"{tmp_path}/one file.parquet"
    spark.range(5000).coalesce(1).write.parquet(path)
    table, cores = spark.read.parquet(path), spark.sparkContext.defaultParallelism
    assert spread(table).rdd.getNumPartitions() == cores
    dealt = spread(table, bytes_a_task=1000)
    assert dealt.rdd.getNumPartitions() > 2 * cores and dealt.count() == 5000
