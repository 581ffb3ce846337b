"""End-to-end audit jobs composed from the operators."""
