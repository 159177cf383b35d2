"""DataFrame operators: rules, validation, checks, metrics, scoring and reports."""
