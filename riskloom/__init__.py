"""riskloom: card-payment fraud analytics as Spark DataFrame and Structured Streaming jobs.

The library turns a topic of transaction messages into per-customer event-time
features, labels and splits them, trains and evaluates MLlib tree ensembles,
validates and scores requests in batch or as a stream, and computes drift,
counters and latency metrics from the prediction log.

Layout:

* ``functions``  - column expressions (JSON parsing, event time, request checks).
* ``sources``    - table readers, stream sources, replay-safe sinks, model store.
* ``operators``  - DataFrame -> DataFrame building blocks.
* ``plans``      - end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs over the same operators.
"""

__version__ = "0.1.0"
