"""DataFrame operators: merge, clean, enrich, check, reconcile, LOD, windows, incremental."""
