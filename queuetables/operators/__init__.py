"""DataFrame operators: decoders, quarantine split, batching, deduplication, sequences."""
