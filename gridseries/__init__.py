"""gridseries: Spark jobs for ingesting and cleaning per-plant electricity generation.

A *unit* is one (bidding zone, year) pair: the grain at which generation is
requested, written to the archive and tracked in the status ledger.

Sub-packages:

- ``functions``  column expressions (code decoding, timestamps, archive paths)
- ``operators``  DataFrame -> DataFrame building blocks
- ``sources``    tables, the CSV archive, the status ledger and remote fetching
- ``plans``      ready-made jobs that read the project tables and return a result
- ``streaming``  Structured Streaming jobs over a landing folder of responses
"""

__version__ = "0.1.0"
