"""Streaming jobs that incrementally update a stored table as files arrive in the source folder.

Each takes `source`, `target` and `checkpoint` folders. It processes the available data, stops and
returns its table; the next run resumes from the checkpoint. With a trigger interval in `every`,
such as "30 seconds", it keeps running instead. The event log jobs can also be built on a
caller-supplied stream and started asynchronously; see `runner.StreamJob` and `group`.

Data in the shop's feeds can arrive arbitrarily late, so no job drops rows behind a watermark: row order,
batch boundaries and restarts never change a result. Spark's state store holds previously seen ids,
open carts, and aggregates by user or SKU. The history needed to process late data is stored in files.
"""
