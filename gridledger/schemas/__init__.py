"""Explicit schemas for the inputs and stored tables. Schemas are never inferred from data."""
