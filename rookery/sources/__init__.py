"""Readers and writers: PGN archives, CSV, JSON lines, tables and topics."""
