"""Structured Streaming jobs over fact files that keep arriving.

Every query is checkpointed, so a stop and restart neither loses nor repeats
rows: file sinks commit through their metadata log, ``foreachBatch`` writers
overwrite one folder per batch id, and aggregate results are replaced whole.
Nothing uses a watermark: partners and late bookings may arrive at any time
and must still count, so join state is kept for every row.  Use the RocksDB
state store (``use_disk_backed_state``) so that state lives on local disk and
in checkpoints rather than on the JVM heap.
"""
