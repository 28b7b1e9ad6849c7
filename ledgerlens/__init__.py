"""ledgerlens: ledger ingestion, profiling, cleaning, aggregation, rule flags
and usage analytics as Spark DataFrame operators."""

__version__ = "0.1.0"
