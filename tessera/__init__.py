"""tessera: word-count streams, vector extremes and message routing as Spark jobs.

The package is organised the way a Spark job is assembled:

* ``functions``  column expressions (tokenizing, number decoding, topic patterns, ...)
* ``sources``    readers and writers (record tables, Kafka, sockets, message logs, snapshots)
* ``operators``  DataFrame -> DataFrame building blocks (counts, extremes, routing, RPC)
* ``streaming``  Structured Streaming jobs built from the operators
* ``plans``      complete jobs that read a folder of tables and return a result DataFrame
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
