"""Runnable queries and jobs over a folder of the pipeline's tables.

Every public function here takes ``(spark, tables_dir)``: a session and the
folder holding ``ticker_landings.parquet``, ``quote_history_base.parquet`` and
the other tables.  It returns a DataFrame; jobs write their outputs first and
return what they wrote, read back.
"""
