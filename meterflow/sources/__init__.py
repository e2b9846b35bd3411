"""Readers of landed inputs and writers of delivered outputs."""
