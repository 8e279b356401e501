"""Readers for tables, observation files and line streams, and the keyed table store."""
