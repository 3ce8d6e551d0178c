"""spanlens: distributed profiling, cleaning, comparison, segmentation and condition
modelling for asset inventories, built on Spark DataFrames, Spark SQL and MLlib."""

__version__ = "0.1.0"
