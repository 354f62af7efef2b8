"""Named jobs. Each takes a SparkSession and the folder holding the input tables and
returns a DataFrame; the DataFrame-level building blocks live beside them."""
