"""Survey jobs: flattening, layout queries, profiling, run-log comparison, integration."""
