"""DataFrame operators: cleaning, sampling, features, models and metrics."""
