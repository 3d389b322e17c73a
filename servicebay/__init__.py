"""servicebay: after-sales service analytics and manual search on Spark.

Two halves share one package:

* warranty analytics over dealer, vehicle, technician, sales and service
  tables (loading, data-quality checks, revenue mix and the warranty-risk
  report, service timelines and fleet statistics);
* document search over a stage of PDF manuals (listing, text extraction,
  labelling, chunking, a BM25 keyword index with incremental refresh,
  vector and hybrid ranking).

Every job is a function from DataFrames (or a table folder) to a DataFrame.
The caller owns the SparkSession.
"""

__all__ = ["session"]
