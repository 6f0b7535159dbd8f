"""DataFrame operators: preparation, sampling, aggregation, features, models and metrics."""
