"""DataFrame operators for partitioned logs, consumer offsets and sink records."""
