"""Readers for the input tables and the received transaction files."""
