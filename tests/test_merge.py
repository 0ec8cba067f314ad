import tempfile

from pyspark.sql import functions as F

from tabreg.operators import reports as R
from tabreg.sources.store import VersionedTable
from tabreg.sources.tables import read_table

KEYS, ORDER = ["order_no"], ["received_at", "record_id"]


def _merge(spark, parts):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="merge-", dir="/tmp") + "/t")
    out = None
    for part in parts:
        out = table.upsert(part, KEYS, ORDER, R.latest_per_key)
    return sorted(out.collect())


def test_feed_merge_is_order_free_and_idempotent(spark, small):
    feed = read_table(spark, small, "listing_feed")
    early = feed.where(F.col("batch_day") < 150)
    late = feed.where(F.col("batch_day") >= 150)
    one_shot = _merge(spark, [feed])
    assert _merge(spark, [late, early]) == one_shot
    assert _merge(spark, [early, late, early, feed]) == one_shot
    ids = [r.order_no for r in one_shot]
    assert len(ids) == len(set(ids)) == feed.select("order_no").distinct().count()
