"""CSV loading: quoting, line breaks, NULLs, malformed records and reruns."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from servicebay.sources import csv_tables, versioned

HEADER = "chassis_number,sales_dealer_id,sale_date,sale_price"


def _write(tmp_path, name, text, newline="\n"):
    path = tmp_path / name
    path.write_bytes(text.replace("\n", newline).encode("utf-8"))
    return str(path)


@pytest.mark.parametrize("newline", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_quoting_and_nulls(spark, tmp_path, newline):
    text = (
        f"{HEADER}\n"
        'CH1,"D,1",2020-01-02,10.50\n'
        'CH2,"say ""hi""",2020-01-03,1\n'
        'CH3,a\\b,,\n'
        'CH4,"",2020-01-05,3\n'
        'CH5,"two\nlines",2020-01-06,4\n'
        'CH6, pad ,2020-01-07,5\n'
    )
    path = _write(tmp_path, "sales.csv", text, newline)
    rows = csv_tables.read_csv(spark, path, csv_tables.STAR_SCHEMAS["vehicle_sales"]).collect()
    assert [tuple(r) for r in rows] == [
        ("CH1", "D,1", date(2020, 1, 2), Decimal("10.50")),
        ("CH2", 'say "hi"', date(2020, 1, 3), Decimal("1.00")),
        ("CH3", "a\\b", None, None),
        ("CH4", None, date(2020, 1, 5), Decimal("3.00")),
        ("CH5", f"two{newline}lines", date(2020, 1, 6), Decimal("4.00")),
        ("CH6", " pad ", date(2020, 1, 7), Decimal("5.00")),
    ]


def test_crlf_inside_quotes_kept_in_lf_files(spark, tmp_path):
    path = _write(tmp_path, "s.csv", f"{HEADER}\nCH1,\"a\r\nb\",2020-01-01,1\n")
    rows = csv_tables.read_csv(spark, path, csv_tables.STAR_SCHEMAS["vehicle_sales"]).collect()
    assert rows[0].sales_dealer_id == "a\r\nb"


def test_header_only_gives_no_rows(spark, tmp_path):
    path = _write(tmp_path, "s.csv", f"{HEADER}\n")
    assert csv_tables.read_csv(spark, path, csv_tables.STAR_SCHEMAS["vehicle_sales"]).count() == 0


@pytest.mark.parametrize(
    "line",
    ["CH1,D1,2020-01-02", "CH1,D1,2020-01-02,1,2", "CH1,D1,2020-13-45,1", "CH1,D1,2020-01-02,123456789012.00"],
    ids=["too-few", "too-many", "bad-date", "decimal-overflow"],
)
def test_malformed_records_fail_and_publish_nothing(spark, tmp_path, line):
    path = _write(tmp_path, "s.csv", f"{HEADER}\nCH0,D0,2020-01-01,1\n{line}\n")
    base = str(tmp_path / "tables")
    with pytest.raises(Exception):
        csv_tables.load_table(spark, path, "vehicle_sales", base)
    assert versioned.current_path(spark, base, "vehicle_sales") is None


def test_rerun_replaces(spark, tmp_path):
    path = _write(tmp_path, "s.csv", f"{HEADER}\nCH1,D1,2020-01-02,1\nCH2,D1,2020-01-02,2\n")
    base = str(tmp_path / "tables")
    csv_tables.load_table(spark, path, "vehicle_sales", base)
    csv_tables.load_table(spark, path, "vehicle_sales", base)
    assert versioned.read_current(spark, base, "vehicle_sales").count() == 2
    assert versioned.latest_version(spark, base) == 2


@pytest.mark.parametrize("split_bytes", [64, 150, 1000])
def test_one_file_is_read_in_many_tasks(spark, tmp_path, split_bytes):
    """Line breaks, quotes and header words inside quoted fields, at every place of a split."""
    texts = ["plain", "two\r\nlines", 'a "quoted" word', "\n\n", f"{HEADER}\nCH0,x,2020-01-01,1", ",", '"', "long\n" * 60]
    want = [(f"CH{k}", texts[k % len(texts)], date(2020, 1, 1), Decimal(k)) for k in range(300)]
    for newline in ("\n", "\r\n"):
        lines = [HEADER, *(f'{c},"{t.replace(chr(34), chr(34) * 2)}",{d},{n}' for c, t, d, n in want)]
        path = tmp_path / f"one-{len(newline)}.csv"
        path.write_bytes(newline.join(lines).encode())
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        spark.conf.set("spark.sql.files.minPartitionNum", 1)
        try:
            rows = csv_tables.read_csv(spark, str(path), csv_tables.STAR_SCHEMAS["vehicle_sales"])
            assert rows.rdd.getNumPartitions() > 10
            assert sorted(tuple(r) for r in rows.collect()) == sorted(want)
        finally:
            for name in ("maxPartitionBytes", "openCostInBytes", "minPartitionNum"):
                spark.conf.unset(f"spark.sql.files.{name}")


def test_an_unclosed_quote_fails(spark, tmp_path):
    path = _write(tmp_path, "s.csv", f'{HEADER}\nCH1,"D1,2020-01-02,1\nCH2,D1,2020-01-02,2\n')
    with pytest.raises(Exception):
        csv_tables.read_csv(spark, path, csv_tables.STAR_SCHEMAS["vehicle_sales"]).collect()
