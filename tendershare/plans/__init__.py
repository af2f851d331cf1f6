"""Idempotent batch jobs that read sources, compose operators and write warehouse tables."""
