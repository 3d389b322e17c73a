"""Fault codes predicted from technicians' notes and replaced parts, for service records that lack one."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servicebay.functions.text import fault_codes, part_names, tokens
from servicebay.session import materialize

FEATURES = 1 << 14
# One record in so many is kept out of training, by a checksum of its id.
HELD_OUT = 5


def described_events(service: DataFrame) -> DataFrame:
    """``service_id, fault_code, words, held_out``: one row per event with the words of its notes and its parts.

    ``fault_code`` is the first code of the event, NULL if it has none. Re-sent copies count once.
    """
    notes = tokens(F.coalesce("technician_notes", F.lit("")))
    parts = F.transform(F.coalesce(part_names(F.col("parts_replaced")), F.array()), lambda p: F.concat(F.lit("part "), F.lower(p)))
    events = service.select(
        "service_id", F.get(fault_codes(F.col("fault_code")), F.lit(0)).alias("fault_code"), F.array_distinct(F.concat(notes, parts)).alias("words")
    )
    held_out = F.crc32(F.col("service_id").cast("string")) % HELD_OUT == 0
    return events.groupBy("service_id").agg(F.max("fault_code").alias("fault_code"), F.max("words").alias("words")).withColumn("held_out", held_out)


def predict_fault_codes(service: DataFrame) -> DataFrame:
    """``service_id, fault_code, predicted, probability`` for events without a code and those held out.

    The model counts words per code in one pass over the other events. The held-out events show how far to trust it,
    see :func:`accuracy`. Without any coded event to learn from there are no rows.
    """
    events = materialize(described_events(service))
    known = events.filter("fault_code is not null and not held_out")
    if known.isEmpty():
        return events.select("service_id", "fault_code", F.lit("").alias("predicted"), F.lit(0.0).alias("probability")).limit(0)
    labels = StringIndexer(inputCol="fault_code", outputCol="label", stringOrderType="alphabetAsc").fit(known)
    words = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    bayes = NaiveBayes(smoothing=0.1)
    model = Pipeline(stages=[words, bayes]).fit(labels.transform(known))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    asked = events.filter("fault_code is null or held_out")
    found = named.transform(model.transform(asked))
    return found.select("service_id", "fault_code", "predicted", F.array_max(vector_to_array("probability")).alias("probability"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: ``events`` with a known code among the predictions, the share predicted right, and that of the most frequent code."""
    known = predictions.filter("fault_code is not null")
    by_code = known.groupBy("fault_code").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("fault_code")).alias("right"))
    total = F.sum("n")
    return by_code.agg(total.alias("events"), F.try_divide(F.sum("right"), total).alias("accuracy"), F.try_divide(F.max("n"), total).alias("most_frequent"))
