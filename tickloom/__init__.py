"""Batch and streaming market analytics for exchange trades, built on Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, and ``sources`` reads and writes tables and topics. ``jobs`` contains scheduled
batch jobs, ``streaming`` contains long-running streaming jobs, and ``plans`` runs each of them
against a directory of captured data.
"""

__version__ = "0.1.0"
