"""skein: Spark jobs for listening logs, social-message feeds, text corpora,
a wide-column account store and budget alerts.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own column expressions, so Catalyst can prune, push down and
pipeline the whole job.  Sub-packages:

* ``functions``  -- column expressions (parsing, words, JSON kinds, times)
* ``sources``    -- readers for text lines, TSV loads, tables and queries
* ``sinks``      -- text, JSON-lines, table, search-index bulk and
                    per-window writers
* ``operators``  -- the table-to-table operators
* ``plans``      -- end-to-end jobs and named queries over a data folder
* ``streaming``  -- Structured Streaming forms of the incremental jobs
"""

__version__ = "0.1.0"
