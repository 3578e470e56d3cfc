"""starmart: a Spark job library that turns monthly trip extracts into a star-schema mart.

Layers, from the bottom up:

* ``functions`` - column expressions: checked casts, labels, month text.
* ``sources``   - extract folders, lake publishing, file listings, the origin
  manifest and fetcher, relational databases over JDBC.
* ``operators`` - DataFrame-to-DataFrame steps: conforming raw rows, building
  dimensions and facts, key audits, merges, data-quality reports, reports.
* ``plans``     - multi-step loads that write tables: raw load, mart load,
  monthly backfill and refresh.
* ``streaming`` - the same merge driven by a file stream.
* ``jobs``      - ready-to-run jobs that read the named tables from a folder.
"""

__all__ = ["spec"]
