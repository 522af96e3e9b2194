"""Readers and writers for the formats tickets and reports travel in: text, CSV, JSON and JDBC."""
