"""DataFrame-to-DataFrame operators for observations, models, scoring and evaluation."""
