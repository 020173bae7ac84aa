"""Batch jobs that write data: loads, model training, exports and the end-to-end pipeline."""
