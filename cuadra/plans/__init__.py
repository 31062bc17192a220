"""Reports and jobs, one module per business domain."""
