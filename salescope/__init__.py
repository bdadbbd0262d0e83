"""Sales analytics and purchase-propensity modelling on Apache Spark.

Subpackages, from the lowest layer to the highest:

- ``functions``: column expressions (rates, bands, months, classifier metrics).
- ``sources``: Parquet, CSV and workbook I/O, and incrementally loaded tables.
- ``operators``: DataFrame transformations (cleaning, reports, history, profiling, evaluation).
- ``models``: feature encoding, the two classifiers and training run tracking.
- ``plans``: batch jobs that read input tables and write to an output directory.
- ``streaming``: jobs that update tables as data arrives.
- ``queries``: one entry point per result, each reading from a directory of tables.
- ``llm``: text corpus preprocessing for language model training. No other subpackage depends on it.
"""

__version__ = "0.1.0"
