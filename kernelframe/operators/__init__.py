"""Table-in, table-out operators: kernels, scoring, metrics, sampling, training terms."""
