"""mercato: retail analytics on Spark.

A library of DataFrame -> DataFrame jobs for a retail chain's landing feeds:
typed file loading with a load ledger, staging (typing and deduplication),
slowly changing dimensions, customer identity resolution, a sales, inventory
and marketing star schema, multi-touch attribution, customer segmentation,
reconciliation, data-quality checks, governed outputs, log analytics and
Structured Streaming jobs for continuous ingest and live stock.
"""

__all__ = ["Warehouse"]


def __getattr__(name):
    if name == "Warehouse":
        from mercato.warehouse import Warehouse

        return Warehouse
    raise AttributeError(name)
