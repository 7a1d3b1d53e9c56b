"""Composite jobs: each reads the raw tables and returns (or writes) a model."""
