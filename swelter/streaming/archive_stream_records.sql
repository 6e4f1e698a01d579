SELECT sequence_no, shard_id, partition_key, arrived_at, value FROM stream_records
