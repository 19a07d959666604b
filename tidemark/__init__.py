"""tidemark: retail purchase and stock market event analytics on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators
(``tidemark.operators``), column functions (``tidemark.functions``), log
sources and sinks (``tidemark.sources``), Structured Streaming jobs
(``tidemark.streaming``) and ready-made jobs over a folder of landed tables
(``tidemark.plans``).
"""

__version__ = "0.1.0"
