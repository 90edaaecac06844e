"""Cohort assembly, profiling and binary-outcome modelling on Apache Spark."""

__version__ = "0.1.0"
