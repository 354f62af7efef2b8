"""maskframe: Spark-native tables for surface-defect segmentation labels and predictions.

Masks are kept as run-length intervals for as long as possible; pixels are only
materialised where geometry needs them. Every public job is a plain function that
takes a SparkSession and the folder holding the input tables and returns a DataFrame.
"""

__version__ = "0.1.0"
