"""Readers and writers for the tables, CSV files, landed responses and pages."""
