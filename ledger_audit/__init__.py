"""Distributed audit of accounts-payable invoice ledgers on Spark.

Five risk rules (duplicate payments, anomalous amounts, missing data,
unusually active vendors, amounts far from a vendor's mean), one consolidated
risk report, the tables behind the audit charts, CSV ledger export loading
and fault seeding, all as DataFrame transformations of built-in Spark
expressions.
"""

__version__ = "0.1.0"
