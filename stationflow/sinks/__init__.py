"""Sinks: readings and summary tables, raw archive, staging, mirror, JDBC."""
