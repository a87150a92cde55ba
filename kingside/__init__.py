"""kingside: chess-game analytics and outcome classifiers on Spark.

Operators take DataFrames and column names and return DataFrames; the work
runs on Spark (Catalyst plans, Spark ML), and only small results such as
category dictionaries, fitted models and tuning scores reach the driver.

Subpackages:
    functions  column expressions (labels, time controls, hashing)
    sources    table, CSV and CSV-drop readers and result sinks
    operators  preparation, profiling, distributions, encoding, sampling,
               evaluation and revision merging
    plans      end-to-end jobs (exploration, modelling, ingest) that read
               tables from a folder and return or write result tables
    streaming  Structured Streaming versions of the ingest and audit jobs
"""

__version__ = "0.1.0"
