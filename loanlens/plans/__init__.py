"""One job per report. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is the folder that holds the Parquet tables ``loan_book``,
``loan_updates``, ``loan_scores`` and ``rate_card``. Some modules also hold
a DuckDB SQL statement per report (``*_SQL`` constants) that states the same
result independently; the tests compare the two.
"""
