"""Stage listing, labels, PDF extraction and document-level jobs."""

from __future__ import annotations

import hashlib
import os
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from table_helpers import ODD, SMALL, assert_matches_sql, duck, rows_of
import stagewriter
from pdfwriter import make_pdf
from servicebay.functions.labels import labelled
from servicebay.functions.pdf import PdfError, _tokens, layout_text
from servicebay.operators import chunks, documents
from servicebay.plans import documents as jobs
from servicebay.sources import stage


def test_label_rules(spark):
    paths = [
        "MODEL-T2000_Service_Guide.pdf",
        "WARRANTY_POLICY.pdf",
        "WARRANTY-POLICY-T6000.pdf",
        "MODEL-T9000-T4000_Service_Guide.pdf",
        "misc/notes.pdf",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "relative_path string")
    got = [tuple(r) for r in df.select("relative_path", *labelled(F.col("relative_path"))).collect()]
    assert got == [
        ("MODEL-T2000_Service_Guide.pdf", "SERVICE_GUIDE", "Model T2000 Service Guide", "T2000"),
        ("WARRANTY_POLICY.pdf", "WARRANTY_POLICY", "Warranty Policy", None),
        ("WARRANTY-POLICY-T6000.pdf", "WARRANTY_POLICY", "Warranty Policy", "T6000"),
        ("MODEL-T9000-T4000_Service_Guide.pdf", "SERVICE_GUIDE", "Model T9000-T4000 Service Guide", "T4000"),
        ("misc/notes.pdf", "SERVICE_GUIDE", "misc/notes.pdf Service Guide", None),
    ]
    only_pdf = documents.document_metadata(
        spark.createDataFrame([("scan.PDF",), ("readme.txt",), ("a.pdf",), ("a.pdf",)], "relative_path string")
    )
    assert [r.relative_path for r in only_pdf.collect()] == ["a.pdf"]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(jobs.duplicate_files, documents.DUPLICATE_FILES_SQL)],
    ids=["duplicate_files"],
)
def test_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def test_layout_text_round_trip():
    # Made-up manual pages for the test.
    pages = [
        [(16, "Model T6000 Service Guide"), (10, "Torque (M8) to 25 Nm \\ check"), (10, "Kühlmittel prüfen – €5")],
        [],
        [(10, "second page"), (13, "Heading"), (10, "more")],
    ]
    text = layout_text(make_pdf(pages))
    assert text == (
        "# Model T6000 Service Guide\nTorque (M8) to 25 Nm \\ check\nKühlmittel prüfen – €5"
        "\n\n"
        "\n\nsecond page\n# Heading\nmore"
    )
    assert layout_text(make_pdf([[(10, "plain")]], compress=False)) == "plain"
    assert layout_text(make_pdf([[]])) == ""


# Deliberately broken files, made up for the test: empty, random bytes after a
# header, a cut-off PDF, and a text note.
@pytest.mark.parametrize(
    "data",
    [b"", b"%PDF-1.4\n" + os.urandom(300), make_pdf([[(10, "cut")]])[:-40], b"Upload notes\r\n"],
    ids=["empty", "random", "truncated", "text"],
)
def test_broken_files_raise(data):
    with pytest.raises(PdfError):
        layout_text(data)


def test_strings_are_read_in_runs():
    class Content(bytes):
        reads = 0

        def __getitem__(self, key):
            Content.reads += 1
            return super().__getitem__(key)

    content = Content(b"(" + b"a" * 5000 + b"\\051(" + b"b" * 5000 + b"))" + b" " * 5000 + b"[(" + b"c" * 5000 + b")] TJ")
    found = [("str", b"a" * 5000 + b")(" + b"b" * 5000 + b")"), ("[",), ("str", b"c" * 5000), ("]",), ("op", b"TJ")]
    assert list(_tokens(content)) == found
    assert Content.reads < 50


def test_extraction_keeps_going(spark, tmp_path):
    # One readable PDF and two deliberately corrupted ones, made up for the test.
    good = make_pdf([[(10, "fine")]])
    files = spark.createDataFrame(
        [("a.pdf", good), ("b.pdf", b"%PDF-1.4\n\x00\x01garbage"), ("c.pdf", good[:50])],
        "relative_path string, content binary",
    )
    got = {r.relative_path: (r.content, r.error) for r in documents.extract_text(files).collect()}
    assert got["a.pdf"] == ("fine", None)
    assert got["b.pdf"][0] is None and got["b.pdf"][1]
    assert got["c.pdf"][0] is None and got["c.pdf"][1]


def _make_stage(root):
    files = {
        "MODEL-T2000-1_Service_Guide.pdf": make_pdf([[(10, "alpha")]]),
        "bulletins/TSB 7-T4000 réglage.pdf": make_pdf([[(10, "beta")]]),
        "archive/3/MODEL-T8000_Service_Guide.PDF": make_pdf([[(10, "gamma")]]),
        "readme_1.txt": b"notes",
        "empty.pdf": b"",
        "_draft.pdf": b"draft",
        ".old/_v1/.hidden.pdf": b"hidden",
    }
    for rel, data in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    return files


def test_stage_listing_and_scan(spark, tmp_path):
    root = str(tmp_path / "stage")
    files = _make_stage(root)
    listed = {r.relative_path: r.size for r in stage.list_files(spark, root).collect()}
    assert listed == {k: len(v) for k, v in files.items()}
    scanned = {r.relative_path: bytes(r.content) for r in stage.scan_pdfs(spark, root).collect()}
    assert scanned == {k: v for k, v in files.items() if k.endswith(".pdf") and v}


def test_stage_is_handed_over_in_small_batches(spark, tmp_path, monkeypatch):
    for k in range(7):
        (tmp_path / f"{k}.pdf").write_bytes(b"x" * (k + 1))

    def small(rows, columns):
        assert len(rows) <= 2
        return pd.DataFrame(rows, columns=columns)

    monkeypatch.setattr(stage, "pd", SimpleNamespace(DataFrame=small))
    monkeypatch.setattr(stage, "ENTRIES_AT_ONCE", 2)
    monkeypatch.setattr(stage, "BYTES_AT_ONCE", 5)
    found = {r.relative_path: (r.size, bytes(r.content)) for r in stage.scan_pdfs(spark, str(tmp_path)).collect()}
    assert found == {f"{k}.pdf": (k + 1, b"x" * (k + 1)) for k in range(7)}


def test_stage_resolution_by_time(spark):
    from datetime import datetime

    log = spark.createDataFrame(
        [
            ("a.pdf", datetime(2020, 1, 1), None, 1, b"1"),
            ("a.pdf", datetime(2021, 1, 1), None, 1, b"2"),
            ("b.pdf", datetime(2020, 1, 1), datetime(2020, 6, 1), 1, b"3"),
            ("c.pdf", datetime(2022, 1, 1), None, 1, b"4"),
        ],
        "relative_path string, uploaded_at timestamp, removed_at timestamp, size bigint, content binary",
    )
    final = {r.relative_path: bytes(r.content) for r in stage.stage_files(log).collect()}
    assert final == {"a.pdf": b"2", "c.pdf": b"4"}
    mid = {r.relative_path: bytes(r.content) for r in stage.stage_files(log, datetime(2020, 3, 1)).collect()}
    assert mid == {"a.pdf": b"1", "b.pdf": b"3"}


def test_stage_folder_matches_log(spark):
    """The stage folder written from the log lists exactly the log's present files."""
    root = stagewriter.write(spark, SMALL)
    listed = {r.relative_path: r.size for r in stage.list_files(spark, root).collect()}
    expected = dict(duck(SMALL).execute(documents.STAGE_LISTING_SQL).fetchall())
    assert listed == expected
    scanned = {r.relative_path: hashlib.sha256(bytes(r.content)).hexdigest() for r in stage.scan_pdfs(spark, root).collect()}
    want = {
        p: hashlib.sha256(bytes(c)).hexdigest()
        for p, c in duck(SMALL).execute(
            "WITH latest AS (SELECT relative_path, arg_max(removed_at, uploaded_at) r, arg_max(content, uploaded_at) c "
            "FROM doc_files GROUP BY 1) SELECT relative_path, c FROM latest WHERE r IS NULL "
            "AND relative_path LIKE '%.pdf' AND octet_length(c) > 0"
        ).fetchall()
    }
    assert scanned == want


def test_audit_order(spark):
    raw = spark.createDataFrame(
        [("a", "SERVICE_GUIDE", "t", None, "xyz"), ("b", "SERVICE_GUIDE", "t", "T2000", None),
         ("c", "WARRANTY_POLICY", "t", "T9000", ""), ("d", "SERVICE_GUIDE", "t", "T4000", "é")],
        "relative_path string, document_type string, document_title string, model_number string, extracted_text string",
    )
    got = rows_of(documents.extraction_audit(raw))
    assert [(r[0], r[4]) for r in got] == [("b", None), ("d", 1), ("a", 3), ("c", 0)]


def test_texts_and_chunks_are_handed_over_a_few_files_at_a_time(spark, monkeypatch):
    """A task's memory depends on a few documents, not on how many stand in one batch."""
    files = spark.createDataFrame([], "relative_path string, content binary")
    texts = spark.createDataFrame([], "doc_id long, text string")
    monkeypatch.setattr(type(files), "mapInArrow", lambda self, task, schema: task)
    batch = pa.record_batch({"relative_path": [str(k) for k in range(1000)], "content": [b"no PDF"] * 1000})
    sizes = [len(part) for part in documents.extract_text(files)(iter([batch]))]
    assert sum(sizes) == 1000 and max(sizes) <= 64
    batch = pa.record_batch({"doc_id": range(1000), "text": ["one short text"] * 1000})
    sizes = [len(part) for part in chunks.chunk_texts(texts)(iter([batch]))]
    assert sum(sizes) == 1000 and max(sizes) <= 64
