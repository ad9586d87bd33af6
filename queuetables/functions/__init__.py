"""Column-level helpers: Avro schemas and binary reading, Arrow types, routing keys."""
