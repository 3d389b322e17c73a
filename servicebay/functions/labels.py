"""Document labels derived from a stage-relative path.

The rules are fixed and evaluated as built-in expressions:

* a path matching ``%WARRANTY_POLICY%`` (``_`` is the LIKE wildcard, so
  ``WARRANTY-POLICY`` matches too) is a warranty policy, anything else a
  service guide;
* a policy's title is ``Warranty Policy``; a guide's title is the path with
  ``_Service_Guide.pdf`` removed, ``MODEL-`` replaced by ``Model `` and
  `` Service Guide`` appended;
* the model is the first of the five model numbers, in list order, that
  occurs anywhere in the path.

No case folding or trimming is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five truck models, in the order the model rule tries them.
MODELS = ("T2000", "T4000", "T6000", "T8000", "T9000")
# Document types.
WARRANTY_POLICY = "WARRANTY_POLICY"
SERVICE_GUIDE = "SERVICE_GUIDE"
POLICY_PATTERN = "%WARRANTY_POLICY%"
POLICY_TITLE = "Warranty Policy"
GUIDE_SUFFIX = "_Service_Guide.pdf"
MODEL_PREFIX = "MODEL-"
MODEL_TITLE_PREFIX = "Model "
GUIDE_TITLE_SUFFIX = " Service Guide"
PDF_SUFFIX = "%.pdf"


def is_pdf(path: Column) -> Column:
    """Paths ending in ``.pdf`` exactly (``.PDF`` is not selected)."""
    return path.like(PDF_SUFFIX)


def document_type(path: Column) -> Column:
    return F.when(path.like(POLICY_PATTERN), F.lit(WARRANTY_POLICY)).otherwise(F.lit(SERVICE_GUIDE))


def document_title(path: Column) -> Column:
    stripped = F.replace(F.replace(path, F.lit(GUIDE_SUFFIX), F.lit("")), F.lit(MODEL_PREFIX), F.lit(MODEL_TITLE_PREFIX))
    guide = F.concat(stripped, F.lit(GUIDE_TITLE_SUFFIX))
    return F.when(path.like(POLICY_PATTERN), F.lit(POLICY_TITLE)).otherwise(guide)


def model_number(path: Column) -> Column:
    expr = F.lit(None).cast("string")
    for model in reversed(MODELS):
        expr = F.when(path.like(f"%{model}%"), F.lit(model)).otherwise(expr)
    return expr


def labelled(path: Column) -> list[Column]:
    """The three label columns for a path column, named as stored."""
    return [
        document_type(path).alias("document_type"),
        document_title(path).alias("document_title"),
        model_number(path).alias("model_number"),
    ]
