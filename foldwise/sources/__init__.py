"""Readers for input tables and writers for result tables."""
