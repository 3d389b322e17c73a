"""Changes between versions of a manual. All manuals are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pdfwriter

from servicebay.operators import manuals
from table_helpers import rows_of

OLD = "Intro\n\n# Pump\ncheck it \n# Hose\nold\n# Same\nx\n# Same\nx\n# Gone\nbye"
NEW = "# Hose\nnew\n\n# Same\nx\n# Pump\ncheck it\n#No heading\n# Hose\nsecond\n# Same\ny"


def test_sections_added_removed_and_reworded(spark):
    days = [datetime(2024, 1, d) for d in (1, 2, 3)]
    texts = spark.createDataFrame([("m.pdf", days[1], NEW), ("m.pdf", days[0], OLD), ("m.pdf", days[2], ""), ("once.pdf", days[0], OLD)], "relative_path string, uploaded_at timestamp_ntz, content string")
    found = rows_of(manuals.section_changes(texts).filter("uploaded_at = timestamp_ntz'2024-01-02'").drop("relative_path", "uploaded_at"))
    assert sorted(found, key=repr) == sorted([
        (0, None, "REMOVED", "", "Intro", None),
        (1, 2, "CHANGED", "Pump", "check it", "check it\n#No heading"),
        (2, 0, "CHANGED", "Hose", "old", "new"),
        (None, 3, "ADDED", "Hose", None, "second"),
        (4, 4, "CHANGED", "Same", "x", "y"),
        (5, None, "REMOVED", "Gone", "bye", None),
    ], key=repr)
    emptied = manuals.section_changes(texts).filter("uploaded_at = timestamp_ntz'2024-01-03'")
    assert {r.change for r in emptied.collect()} == {"REMOVED"} and emptied.count() == 5
    assert manuals.section_changes(texts.limit(0)).count() == 0


def test_unreadable_versions_are_passed_over(spark):
    def pdf(*words):
        return pdfwriter.make_pdf([[(14, "Pump"), (10, w), (10, "same")] for w in words])

    day = datetime(2024, 1, 1)
    rows = [("m.pdf", day, pdf("old")), ("m.pdf", day.replace(day=2), b"%PDF-1.4 broken"), ("m.pdf", day.replace(day=3), pdf("new")), ("m.PDF", day, b"")]
    log = spark.createDataFrame(rows + rows[:1], "relative_path string, uploaded_at timestamp_ntz, content binary")
    found = manuals.section_changes(manuals.version_texts(log))
    assert rows_of(found) == [("m.pdf", day.replace(day=3), 0, 0, "CHANGED", "Pump", "old\nsame", "new\nsame")]
