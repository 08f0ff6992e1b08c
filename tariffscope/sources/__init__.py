"""Landed tables, raw-file scans and stored facts."""
