"""Which micro-batches of a stream a warehouse already holds."""

from __future__ import annotations

import json

from barmart.sources.warehouse import Transaction, Warehouse


class StreamProgress:
    """Remembers the last applied batch of a query together with the checkpoint that numbered it.

    Batch numbers start anew with every checkpoint, so a number only counts
    for the checkpoint it came from.  Spark writes an id into each.
    """

    def __init__(self, query_name: str, checkpoint_location: str | None = None):
        self.query_name, self.checkpoint_location = query_name, checkpoint_location

    def _checkpoint_id(self, warehouse: Warehouse) -> str:
        if self.checkpoint_location is None:
            return ""
        return json.loads(warehouse.spark.read.text(f"{self.checkpoint_location}/metadata").first().value)["id"]

    def done(self, warehouse: Warehouse, batch_id: int) -> bool:
        """True for a batch that was published before a failure and comes again."""
        meta = warehouse.snapshot().meta
        return meta.get(f"checkpoint:{self.query_name}") == self._checkpoint_id(warehouse) and batch_id <= int(meta[f"stream:{self.query_name}"])

    def record(self, tx: Transaction, batch_id: int) -> None:
        tx.meta[f"stream:{self.query_name}"] = batch_id
        tx.meta[f"checkpoint:{self.query_name}"] = self._checkpoint_id(tx.warehouse)
