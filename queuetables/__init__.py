"""queuetables: message-queue traffic as typed Spark tables and streams.

The package reads queues with Structured Streaming (acknowledging only after storing),
decodes payloads (raw, text, Avro, framed and versioned Avro, user decoders) as
DataFrame operations that work on batch and streaming data alike, groups messages into
batches by size or age, and routes undecodable messages to a quarantine table.
"""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Functions defined in this package (Arrow UDFs, stateful stream functions, the
    # queue data source) are shipped to executors by value, so executors do not need
    # the package installed or on their PYTHONPATH.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

__version__ = "0.1.0"
