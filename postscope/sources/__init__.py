"""Readers of export files and tables, and writers of results."""
