"""Readers for the input tables and inbox files, and writers for the published outputs."""
