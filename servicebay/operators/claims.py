"""Warranty claims against the coverage terms of the warranty policies, and an audit of all that speaks against a claim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from servicebay.functions.labels import WARRANTY_POLICY
from servicebay.functions.text import part_names
from servicebay.operators.timelines import first_sales

# A coverage term as policies state it: part, months and miles.
TERM_PATTERN = r"Claims for (.+?) are covered for (\d{1,9}) months or (\d{1,9}) miles, whichever occurs first\."
WHITE_SPACE = " \t\n\x0b\x0c\r"


def coverage_terms(raw: DataFrame) -> DataFrame:
    """``relative_path, model_number, part, months, miles`` of every term in the extracted text of a policy.

    Documents without text, and thus unreadable ones, have none. Parts are trimmed and in lower case.
    """
    policies = raw.filter((F.col("document_type") == WARRANTY_POLICY) & F.col("extracted_text").isNotNull())
    sentences = policies.select(
        "relative_path", "model_number", F.explode(F.regexp_extract_all("extracted_text", F.lit(TERM_PATTERN), F.lit(0))).alias("_s")
    )
    group = [F.regexp_extract("_s", TERM_PATTERN, k) for k in (1, 2, 3)]
    return sentences.select(
        "relative_path",
        "model_number",
        F.lower(F.trim(group[0])).alias("part"),
        group[1].cast("int").alias("months"),
        group[2].cast("int").alias("miles"),
    )


def widest_terms(terms: DataFrame) -> DataFrame:
    """``part, model_number, months, miles`` of the terms that no other one of their part and model includes.

    What any term covers, one of these covers as well. However many policies there are, few remain for a part.
    """
    longest = terms.groupBy("part", "model_number", "months").agg(F.max("miles").alias("miles"))
    longer = Window.partitionBy("part", "model_number").orderBy(F.desc("months")).rowsBetween(Window.unboundedPreceding, -1)
    included = F.coalesce(F.max("miles").over(longer) >= F.col("miles"), F.lit(False))
    return longest.withColumn("_included", included).filter(~F.col("_included")).drop("_included")


def claims_outside_coverage(terms: DataFrame, vehicles: DataFrame, sales: DataFrame, service: DataFrame) -> DataFrame:
    """Replaced parts of warranty claims that some policy names but none covers at the vehicle's age and mileage.

    The widest terms of a part come in one row. So each part of a claim meets one row, and the two ranges are tested there.
    """
    by_part = widest_terms(terms).groupBy("part").agg(F.collect_list(F.struct("model_number", "months", "miles")).alias("_terms"))
    claims = service.filter(
        (F.col("service_type") == "WARRANTY")
        & F.col("chassis_number").isNotNull()
        & F.col("service_date").isNotNull()
        & F.col("mileage").isNotNull()
    )
    parts = F.transform(part_names(F.col("parts_replaced")), lambda p: F.lower(p))
    claims = claims.select(
        "service_id", "chassis_number", "service_dealer_id", "service_date", "mileage", F.explode(F.array_distinct(parts)).alias("part")
    ).distinct()
    # The terms come last: a row that carries them all is filtered where it arises and never shuffled.
    known = claims.join(first_sales(sales), "chassis_number")
    known = known.join(vehicles.select("chassis_number", "model"), "chassis_number", "left").join(by_part, "part")
    applying = F.filter("_terms", lambda t: t["model_number"].isNull() | (t["model_number"] == F.col("model")))

    def covers(term: Column) -> Column:
        return (F.col("service_date") <= F.add_months("first_sale", term["months"])) & (F.col("mileage") <= term["miles"])

    known = known.withColumn("_terms", applying).filter((F.size("_terms") > 0) & ~F.exists("_terms", covers))
    return known.select(
        "service_id", "chassis_number", "service_dealer_id", "service_date", "mileage", "part", "first_sale"
    )


def claim_audit(service: DataFrame, findings: dict[str, DataFrame], mismatches: DataFrame, flags: DataFrame) -> DataFrame:
    """Every warranty claim with a finding: ``service_id, service_dealer_id, findings, claim_amount, denied, risk_flag``.

    ``findings`` maps a code to rows of the ``service_id`` that it holds for. ``mismatches`` are the technicians
    who worked at a ``service_dealer_id`` that is not theirs (code TECHNICIAN), and ``flags`` each dealer's risk flag.
    """
    key = ["service_id", "service_dealer_id"]
    warranty = service.filter(F.col("service_type") == "WARRANTY")
    denied = F.upper(F.trim("claim_status", F.lit(WHITE_SPACE))) == "DENIED"
    claims = warranty.groupBy(*key).agg(
        F.max("service_amount").cast(DecimalType(10, 2)).alias("claim_amount"), F.coalesce(F.max(denied), F.lit(False)).alias("denied")
    )
    found = None
    for code, rows in findings.items():
        rows = rows.select("service_id", F.lit(code).alias("code"))
        found = rows if found is None else found.union(rows)
    found = found.groupBy("service_id").agg(F.collect_set("code").alias("codes"))
    strangers = warranty.select(*key, "technician_id").join(mismatches, ["technician_id", "service_dealer_id"], "left_semi")
    strangers = strangers.select(*key).distinct().withColumn("stranger", F.lit(True))
    joined = claims.join(found, "service_id", "left").join(strangers, key, "left")
    codes = [F.when(F.array_contains("codes", code), code) for code in findings]
    joined = joined.withColumn("findings", F.concat_ws(",", *codes, F.when(F.col("stranger"), "TECHNICIAN")))
    flags = flags.select(F.col("dealer_id").alias("service_dealer_id"), "risk_flag")
    return joined.filter("findings != ''").join(flags, "service_dealer_id", "left").select(
        *key, "findings", "claim_amount", "denied", "risk_flag"
    )
