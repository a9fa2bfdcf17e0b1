"""Structured Streaming forms of the daily lake jobs.

Exports arrive as files; each job reads them as streams.  Append-only datasets
(orders, lines and reviews by day) go to checkpointed file sinks, which commit
each micro-batch exactly once.  Jobs whose earlier output must be corrected when
late or back-dated rows arrive (first-day sellers, growth counts, order
validation) merge each micro-batch into versioned state tables inside
``foreachBatch`` and rewrite only the output partitions the batch affects.
"""
