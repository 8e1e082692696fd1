"""loanlens: loan-portfolio analytics on Spark.

The package audits raw loan extracts, tracks volume, rates and grade mix over
time, measures what finished loans returned by vintage and grade, prepares
borrower features, fits and evaluates repayment models, back-tests score
thresholds, and follows the monthly servicing feed in batch and streaming.

Layout:

- ``sources``: explicit table schemas, readers, written tables.
- ``functions``: column expressions (month parsing, returns, flags, recodes).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``plans``: one job per report, taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs over the servicing feed.
"""

__version__ = "0.1.0"
