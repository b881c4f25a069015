"""Readers and writers: raw-table definitions, landing-file loads and the table store."""
