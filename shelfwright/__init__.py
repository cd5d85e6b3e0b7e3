"""Build, enrich and audit library catalogues with Apache Spark."""

__version__ = "0.1.0"
