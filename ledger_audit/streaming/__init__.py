"""Structured Streaming versions of the audit for invoices that keep arriving."""
