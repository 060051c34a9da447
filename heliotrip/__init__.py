"""Measure how fleets of rooftop solar systems respond to grid disturbances, on Apache Spark."""

__version__ = "0.1.0"
