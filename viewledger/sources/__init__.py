"""Readers and writers for daily tables, CSV folders, the warehouse and reports."""
