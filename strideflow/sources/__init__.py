"""Readers: labelled tables, CSV exports, the column manifest and message topics."""
