"""Whole runs of the ingest, built from the operators."""
