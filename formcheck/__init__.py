"""Spark jobs that ingest, validate and analyze annual form submissions from transit agencies."""
