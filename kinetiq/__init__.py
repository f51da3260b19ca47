"""kinetiq: activity classification on wide sensor-feature tables, on Spark.

The package loads and validates delimited sensor windows, assembles feature
vectors, indexes activity labels, makes repeatable holdout splits and folds,
trains and tunes multilayer perceptrons and random forests with Spark ML,
reports accuracy, error measures, ROC areas and confusion matrices as
DataFrames, and saves models for batch and streaming scoring.

Sub-packages:

- ``functions``: column expressions (feature names, validity, hashing, number parsing).
- ``sources``: table readers, delimited-text readers and writers, model storage.
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: the named jobs and reports, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming ingestion and scoring of delivered lines.
"""

__version__ = "0.1.0"
