"""DataFrame-to-DataFrame operators: loading, staging, models, serving and
quality checks."""
