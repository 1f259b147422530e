"""changeflow: incremental table maintenance on Spark.

Feed loads (CSV extracts) are stamped with lineage, upserted into keyed staging
tables so that only rows whose business values really changed are written, and
the resulting change feed is folded into one wide master table that several
feeds share.  Changed keys go to an append-only key log that a Structured
Streaming job enriches with the master and publishes as JSON messages.

Everything is expressed with the DataFrame, SQL and Structured Streaming APIs;
merges and change capture are DataFrame operators whose results are stored as
plain Parquet.
"""

__version__ = "0.1.0"
