"""Whole-table operators built from Spark joins, aggregates and windows."""
