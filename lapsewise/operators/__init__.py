"""DataFrame operators: features, labels, rankings, metrics and retention rules."""
