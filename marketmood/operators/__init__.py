"""DataFrame-to-DataFrame operators: series windows, text attribution,
sentiment scoring, statistics and models."""
