"""The tips forecaster: base forecast plus a learned correction, trained data-parallel on Spark."""
