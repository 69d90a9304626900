"""Declared schemas, source tables and the date-partitioned marts."""
