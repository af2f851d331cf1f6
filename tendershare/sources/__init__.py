"""Readers and writers for input tables, raw registry files, portal responses and warehouse tables."""
