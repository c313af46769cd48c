"""Query plans: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the source tables as ``<name>.parquet``.  The plans compose
the operators of :mod:`ledgerline.operators`; Catalyst prunes columns and
pushes filters down to the Parquet scans.
"""
