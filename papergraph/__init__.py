"""Scholarly-paper analytics on Spark.

The package turns a metadata dump of papers, stored citation-service answers,
abstract embeddings and a topic model into a working corpus, similarity and
citation networks, topic tables, nested paper records and a property graph
that answers recommendation queries.  Every step is a DataFrame job:

* ``functions`` -- column expressions (cleaning, splitting, parsing);
* ``operators`` -- DataFrame-to-DataFrame operators (joins, aggregates, windows);
* ``sources``   -- readers and writers for tables, CSV, JSON and models;
* ``plans``     -- named jobs that read the input tables and compose operators;
* ``streaming`` -- Structured Streaming jobs over the feeds.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
