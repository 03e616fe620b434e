"""starmart: a PySpark library that loads raw e-mail marketing exports into a star schema.

The inputs are one table of user snapshots, one of campaign launches and four event
feeds (sent, open, click, unsubscribe) that share one schema.  Everything is text as
exported, so the library first types and deduplicates the rows, then builds five
dimensions (user, country, device, campaign, marketing team), resolves each event to
its dimension keys and numbers the resulting fact rows gap-free.  Reports, audits,
incremental loads and streaming loads are built from the same DataFrame operators.

Every transformation is a function from DataFrames to a DataFrame made of built-in
Spark expressions; only :mod:`starmart.sources` and the load plans touch storage.
"""

__version__ = "0.1.0"
