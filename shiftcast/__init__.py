"""shiftcast: Spark-native forecasting data work for daily, multi-location series.

The package turns shift ledgers into a dense location-by-day panel, chooses a
weather station per city, joins and gap-fills weather, imputes missing amounts,
builds calendar and rolling features, trains a small forecaster data-parallel
on Spark, and reports daily, weekly and per-location error.

Every public operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver except model weights and a handful of scalars.
"""

__version__ = "0.1.0"
