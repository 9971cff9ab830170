"""Readers of the input tables and landed CSV text, and the table store."""
