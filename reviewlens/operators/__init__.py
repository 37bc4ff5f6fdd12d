"""Analysis jobs, one module per topic; `sql/` has SQL equivalents of the non-approximate jobs."""
