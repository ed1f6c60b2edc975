"""DataFrame-to-DataFrame operators: flattening, sessions, metrics, checks and reports."""
