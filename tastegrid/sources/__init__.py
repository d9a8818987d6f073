"""Readers and writers: input tables, raw feeds, model artifacts, keyed tables, logs and the shared scratch folder."""
