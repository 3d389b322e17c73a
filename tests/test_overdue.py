"""Overdue trucks from a stream that stops and resumes, with late and repeated records."""

from __future__ import annotations

from datetime import date

from servicebay.streaming import overdue
from table_helpers import rows_of

SERVICE = "service_id long, chassis_number string, service_date date"


def test_reports_come_once_and_late_records_correct_them(spark, tmp_path):
    source, checkpoint, out = (str(tmp_path / p) for p in ("in", "ckpt", "out"))

    def feed(*rows):
        days = [(k, c, d and date.fromisoformat(d)) for k, (c, d) in enumerate(rows)]
        spark.createDataFrame(days, SERVICE).coalesce(1).write.mode("append").parquet(source)
        query = overdue.start(spark, source, SERVICE, out, checkpoint, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        return sorted((c, *(d and d.isoformat() for d in r)) for c, *r in rows_of(overdue.overdue_trucks(spark, out)))

    assert feed(("A", "2020-01-01"), ("B", "2020-03-01"), ("B", "2020-12-31"), (None, "2029-01-01"), ("C", None)) == []
    # Time passes through another truck: A is overdue from the 366th day on, which is 1 January (2020 has 366 days).
    assert feed(("B", "2021-01-01")) == [("A", "2020-01-01", "2021-01-01", None)]
    assert feed(("B", "2021-01-01"), ("A", "2022-06-01")) == [
        ("A", "2020-01-01", "2021-01-01", "2022-06-01"),
        ("B", "2021-01-01", "2022-01-02", None),
    ]
    # One late record moves the next service, the other one fills B's gap up to the present.
    assert feed(("A", "2021-06-01"), ("B", "2021-12-31")) == [("A", "2020-01-01", "2021-01-01", "2021-06-01")]
    assert feed(("A", "2020-12-31")) == []
    # A record counts however late it comes, also after decades.
    assert feed(("A", "1990-01-01")) == [("A", "1990-01-01", "1991-01-02", "2020-01-01")]
