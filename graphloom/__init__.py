"""graphloom: code property graphs of Python corpora, built and served with Spark.

The package inventories a corpus of Python files, extracts a code property graph
(syntax nodes plus AST, CFG, DFG and CALL edges under stable name-based ids),
publishes the graph as keyed JSON events, merges the event log idempotently into
node, edge and metadata tables with Structured Streaming, and reports on those
tables with ordinary DataFrame queries.

Subpackages:
    functions  column expressions (ids, text decoding, line counts, JSON)
    sources    readers and writers (corpus, topic log, CSV/JSON reports)
    operators  reusable relational operators (syntax extraction)
    plans      the jobs: discovery, graph extraction, event decoding, stores, replay
    streaming  the Structured Streaming ingest jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
