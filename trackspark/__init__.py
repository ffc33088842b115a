"""Load football tracking files into a star schema and build reports and models with Spark."""

__version__ = "0.1.0"
