"""Batch jobs that write output: ingest, standardize, load, analyze, document, and the end-to-end pipeline."""
