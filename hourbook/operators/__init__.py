"""DataFrame-to-DataFrame operators: aggregation, as-of schedule, calendar, reshape."""
