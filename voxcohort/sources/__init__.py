"""Readers and writers for recordings, worklists, source spreadsheets and stored tables."""
