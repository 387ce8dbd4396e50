"""offerlens: book price comparison across stores, built on Spark DataFrames.

The package turns raw per-store offer feeds, a category tree, catalog lookups
and a search log into search results, cross-store price comparisons, feed
health reports and rebuilt store feeds.  Every job is a DataFrame plan; nothing
is collected to the Spark driver.

Sub-packages:

- ``functions``: column expressions (feed-line parsing, money, text, hashing).
- ``sources``: reading tables and text feeds, writing feeds and stored tables.
- ``operators``: reusable DataFrame -> DataFrame steps.
- ``plans``: the jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
