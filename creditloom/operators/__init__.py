"""DataFrame operators for profiling, preparing, splitting, scoring and evaluating."""
