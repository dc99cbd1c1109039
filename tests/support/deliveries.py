"""Stream a table in batches, with rows out of order and duplicates spread across files."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from homeledger.sources.warehouse import Warehouse
from homeledger.streaming.source import read_arrivals


def in_deliveries(warehouse, data_dir, table, job, deliveries=3):
    """Run the streaming job once per input file, restarting from persisted state only."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    input_dir = Path(warehouse.root.removeprefix("file:"), "_inbox")
    input_dir.mkdir(parents=True)
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(rows)), deliveries)
    ):
        pq.write_table(rows.take(row_indices), input_dir / f"{batch_id}.parquet")
        writer = job(
            read_arrivals(warehouse.spark, str(input_dir), table),
            Warehouse(warehouse.spark, warehouse.root),
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    return Warehouse(warehouse.spark, warehouse.root)
