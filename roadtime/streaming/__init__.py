"""Incremental and streaming versions of the window, hourly and occupancy jobs.

Every stream is processed in micro-batches through ``foreachBatch`` into a
stored table that is updated idempotently: a batch first writes its rows (or
the totals that include it) into a log partitioned by (partition, batch id), then
recomputes only the partitions it touched from that log and overwrites just
those partitions. Rerunning a batch after a stop rewrites the same log slice
and recomputes the same partitions, so no row is lost or counted twice, and
no unbounded streaming state is kept in memory (late rows may arrive hours
after their window).
"""
