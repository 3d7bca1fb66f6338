"""Whole jobs: the batch run, publishing, history and the per-table entry points."""
