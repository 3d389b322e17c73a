"""Tables of changes, versioned publishing and a restartable stream with late rows."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from servicebay.sources import changes, versioned
from servicebay.streaming import revenue as revenue_stream

SCHEMA = StructType([StructField("k", StringType()), StructField("v", IntegerType())])


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _replace(table, rows, keys, finish=True):
    change = changes.next_change(table.spark, table.base)
    table.replace(change, table.spark.createDataFrame(rows, SCHEMA), table.spark.createDataFrame([(k,) for k in keys], "k string"))
    if finish:
        changes.complete(table.spark, table.base, change)


def test_replaced_keys_hold_only_their_new_rows(spark, tmp_path):
    table = changes.ChangingTable(spark, str(tmp_path / "set"), "t", SCHEMA, ["k"])
    assert table.read().isEmpty()
    _replace(table, [("a", 1), ("b", 2), (None, 3)], ["a", "b", None])
    before = table.read()
    # Replace a, delete the NULL key (no new rows), keep b.
    _replace(table, [("a", 10), ("a", 11)], ["a", None])
    assert _rows(table.read()) == Counter([("a", 10), ("a", 11), ("b", 2)])
    # A reader that began before the change is not disturbed.
    assert _rows(before) == Counter([("a", 1), ("b", 2), (None, 3)])


def test_broken_off_and_repeated_changes(spark, tmp_path):
    table = changes.ChangingTable(spark, str(tmp_path / "set"), "t", SCHEMA, ["k"])
    _replace(table, [("a", 1), ("b", 2)], ["a", "b"])
    _replace(table, [("b", 9)], ["b"], finish=False)
    assert _rows(table.read()) == Counter([("a", 1), ("b", 2)])
    for _ in range(2):
        _replace(table, [("a", 5)], ["a"])
    # Later changes don't bring back what was broken off.
    assert _rows(table.read()) == Counter([("a", 5), ("b", 2)])


def test_tables_of_a_folder_change_together(spark, tmp_path):
    one, two = (changes.ChangingTable(spark, str(tmp_path / "set"), n, SCHEMA, ["k"]) for n in ("one", "two"))
    rows = spark.createDataFrame([("a", 1)], SCHEMA)
    change = changes.next_change(spark, one.base)
    one.replace(change, rows, rows)
    two.replace(change, rows, rows)
    assert one.read().isEmpty() and two.read().isEmpty()
    changes.complete(spark, one.base, change)
    assert _rows(one.read()) == _rows(two.read()) == Counter([("a", 1)])


def test_versioned_set_publishes_tables_together(spark, tmp_path):
    base = str(tmp_path / "v")
    one = spark.createDataFrame([("x", 1)], SCHEMA)
    two = spark.createDataFrame([("y", 2)], SCHEMA)
    versioned.publish(spark, base, {"first": one, "second": two})
    versioned.publish(spark, base, {"first": two})
    assert _rows(versioned.read_current(spark, base, "first")) == Counter([("y", 2)])
    assert _rows(versioned.read_current(spark, base, "second")) == Counter([("y", 2)])


SERVICE = (
    "service_id bigint, service_dealer_id string, service_date date, service_type string, service_amount decimal(10,2)"
)


def test_monthly_stream_folds_late_rows_across_a_restart(spark, tmp_path):
    source, checkpoint, out = (str(tmp_path / p) for p in ("in", "ckpt", "out"))
    batches = [
        [(1, "D1", date(2020, 1, 5), "WARRANTY", Decimal("10.00")), (2, None, date(2020, 1, 6), "REPAIR", Decimal("1.00"))],
        [(3, "D1", date(2020, 2, 1), "MAINTENANCE", Decimal("4.00")), (4, "D1", None, "WARRANTY", Decimal("9.00"))],
        # Arrives late: January of D1 again, an unknown type, and a repeat of row 1.
        [(5, "D1", date(2020, 1, 20), "RECALL", Decimal("7.00")), (1, "D1", date(2020, 1, 5), "WARRANTY", Decimal("10.00"))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SERVICE).coalesce(1).write.mode("append").parquet(source)
        q = revenue_stream.start_monthly(spark, source, SERVICE, out, checkpoint, available_now=True, files_per_batch=1)
        q.awaitTermination()
        assert q.exception() is None
    got = {(r.service_dealer_id, r.month): tuple(r)[2:] for r in revenue_stream.monthly_table(spark, out).read().collect()}
    assert got == {
        ("D1", date(2020, 1, 1)): (Decimal("20.00"), Decimal("0.00"), Decimal("0.00"), 3),
        (None, date(2020, 1, 1)): (Decimal("0.00"), Decimal("0.00"), Decimal("1.00"), 1),
        ("D1", date(2020, 2, 1)): (Decimal("0.00"), Decimal("4.00"), Decimal("0.00"), 1),
    }
