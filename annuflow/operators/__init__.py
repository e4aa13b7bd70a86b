"""DataFrame operators of the workload, grouped by the table they start from."""
