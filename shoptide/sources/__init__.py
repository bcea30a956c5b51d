"""Input schemas and readers for tables, streams, snapshots and saved offsets."""
