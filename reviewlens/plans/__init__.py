"""Pipeline stage orchestration."""
