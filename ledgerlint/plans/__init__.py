"""Jobs and presets: the orders rule suite, batch jobs and named queries."""
