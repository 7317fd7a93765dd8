"""Readers and writers: input tables, CSV and JSON exchange files, stored models."""
