"""What changed between two versions of a manual, section by section."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from servicebay.functions.labels import is_pdf
from servicebay.operators.documents import extract_text

VERSION = ["relative_path", "uploaded_at"]
# The places in a text where a line starts with '# '.
SECTION_START = r"(?dm)^(?=# )"


def version_texts(log: DataFrame) -> DataFrame:
    """``relative_path, uploaded_at, content`` of each readable PDF version of a file that has several.

    ``log`` is the upload log with the files' bytes. Files uploaded once have nothing to compare and are not decoded.
    """
    log = log.filter(is_pdf(F.col("relative_path")))
    several = log.groupBy("relative_path").agg((F.min("uploaded_at") < F.max("uploaded_at")).alias("several")).filter("several")
    texts = extract_text(log.join(several, "relative_path", "left_semi"), VERSION)
    return texts.filter(F.col("content").isNotNull()).select(*VERSION, "content").dropDuplicates(VERSION)


def sections(texts: DataFrame) -> DataFrame:
    """The sections of each text: ``position`` from 0, ``heading`` and ``text`` without blank lines.

    A line that starts with ``# `` opens a section. Lines before the first such line form a section without heading.
    """

    def lines(text):
        return F.filter(F.transform(F.split(text, "\n"), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", "")), lambda x: x != "")

    def section(piece):
        headed = piece.startswith("# ")
        first = F.regexp_replace(F.substring_index(F.substring(piece, 3, 1 << 30), "\n", 1), r"(?U)^\s+|\s+$", "")
        rest = F.when(F.instr(piece, "\n") > 0, F.substring(piece, F.instr(piece, "\n") + 1, F.length(piece))).otherwise("")
        return F.struct(
            headed.alias("headed"),
            F.when(headed, first).otherwise("").alias("heading"),
            F.array_join(lines(F.when(headed, rest).otherwise(piece)), "\n").alias("text"),
        )

    found = F.filter(F.transform(F.split("content", SECTION_START), section), lambda s: s["headed"] | (s["text"] != ""))
    kept = [c for c in texts.columns if c != "content"]
    return texts.select(*kept, F.posexplode(found).alias("position", "s")).select(*kept, "position", "s.heading", "s.text")


def section_changes(texts: DataFrame) -> DataFrame:
    """Sections ADDED, REMOVED or CHANGED in each version of a document since the version before.

    ``texts`` holds ``relative_path, uploaded_at, content``. Sections equal in heading and text cancel out, earliest
    first. Those left over are paired by heading in order.
    """
    by_time = Window.partitionBy("relative_path").orderBy("uploaded_at")
    texts = texts.select(
        "*", F.lead("uploaded_at").over(by_time).alias("next"), (F.row_number().over(by_time) > 1).alias("follows")
    )
    found = sections(texts)
    old = found.filter(F.col("next").isNotNull()).select("relative_path", F.col("next").alias("uploaded_at"), F.lit(True).alias("old"), "position", "heading", "text")
    new = found.filter("follows").select(*VERSION, F.lit(False).alias("old"), "position", "heading", "text")

    def paired(rows: DataFrame, alike: list[str]) -> DataFrame:
        """One row per pair of an old and a new section that are ``alike``, or per section without partner."""
        nth = F.row_number().over(Window.partitionBy(*VERSION, "old", *alike).orderBy("position"))
        sides = [F.max(F.when(F.col("old") == side, F.struct("position", "text"))).alias(name) for side, name in ((True, "was"), (False, "is"))]
        return rows.withColumn("nth", nth).groupBy(*VERSION, *alike, "nth").agg(*sides)

    single = paired(old.union(new), ["heading", "text"]).filter(F.col("was").isNull() | F.col("is").isNull())
    one = F.coalesce("was", "is")
    single = single.select(*VERSION, F.col("was").isNotNull().alias("old"), one["position"].alias("position"), "heading", "text")
    change = F.when(F.col("was").isNull(), "ADDED").when(F.col("is").isNull(), "REMOVED").otherwise("CHANGED")
    return paired(single, ["heading"]).select(
        *VERSION,
        F.col("was.position").alias("old_section"),
        F.col("is.position").alias("new_section"),
        change.alias("change"),
        "heading",
        F.col("was.text").alias("old_text"),
        F.col("is.text").alias("new_text"),
    )
