"""Structured Streaming jobs.

Every job writes through ``foreachBatch`` into ``batch_id=<n>`` partitions,
overwriting the partition of its batch: when a query restarts from its
checkpoint and replays an unfinished batch, the replay replaces that batch's
output instead of adding to it. Sources are file folders (one new file per
arrival) or Kafka topics; offsets live in the checkpoint.
"""
