"""namelink: link free-text insurer names to an authoritative registry with Spark.

The package is organised by the kind of work:

* ``functions`` -- Column expressions: name keys, token scores, field cleaning.
* ``sources``   -- table reads, workbook and listing-page decoding, versioned sinks.
* ``operators`` -- DataFrame -> DataFrame steps: matching tiers, aliases,
  overrides, manual mapping maintenance, reports, approximate summaries.
* ``plans``     -- complete jobs taking ``(spark, folder)``.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
