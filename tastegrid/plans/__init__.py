"""Batch jobs.

Every job takes ``spark`` and ``data`` (see ``tastegrid.sources.dataset``) and returns its result as a DataFrame. Jobs
that write tables put them under ``output_dir``, which defaults to a new directory in the cluster's shared storage.
Jobs that need a fitted model load it from ``model_dir``, or from ``data`` by default.
"""
