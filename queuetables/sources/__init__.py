"""Inputs: the landed tables, the schema registry and the RabbitMQ data source."""
