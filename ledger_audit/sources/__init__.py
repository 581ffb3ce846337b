"""Readers and writers: the invoice ledger, CSV ledger exports and report files."""
