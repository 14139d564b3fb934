"""Ingest the racing service's JSON into typed, append-only history tables."""
