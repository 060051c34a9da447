"""Streaming jobs that update tables incrementally.

Meters re-send and correct readings days later, so late data is never dropped and a watermark cannot
bound the state store. State is kept in time-partitioned tables instead. Each micro-batch reads the
affected minutes or circuits and appends only the changed rows. All of a stream's tables are updated in one
atomic commit, and batches are idempotent, so a stream can safely restart after stopping at any point.
Compaction runs in the same commit, so a stream never has to pause for maintenance.
"""
