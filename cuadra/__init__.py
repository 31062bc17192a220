"""cuadra: business reporting and data-integrity jobs on Spark.

The package turns raw extracts of a clinic network, a card issuer and a
retailer into parameterized reports, keeps current-state tables up to date
(batch and streaming), and checks keys, references and value rules as
set-based Spark jobs.

Layout:

- ``cuadra.sources``    declared schemas, readers, raw loads, the output
                         warehouse, table lifecycle and layout
- ``cuadra.functions``  column expressions: text, display formats, periods
- ``cuadra.operators``  reusable relational building blocks: de-duplication,
                         gap-free numbering, integrity checks, sketches, models
- ``cuadra.plans``      the reports and jobs, one module per business domain
- ``cuadra.streaming``  Structured Streaming ingest and windowed aggregates
"""

__version__ = "0.1.0"
