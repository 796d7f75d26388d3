"""cardlake: Spark jobs for a credit union's card-transaction data.

The source data are four related tables (members, accounts, cards and card
transactions) plus a change feed of transactions. The library snapshots them
into a Bronze layer, joins them into an all-text Silver table, exports it as
CSV, applies the change feed, checks keys, references, types and text, and
builds reports, windows, sketches and models over the transactions.

Every operator is a function from DataFrames to DataFrames; every job in
``cardlake.plans`` takes ``(spark, root)`` where ``root`` is a folder holding
one Parquet file or folder per table. Importing the package has no side
effects.
"""
