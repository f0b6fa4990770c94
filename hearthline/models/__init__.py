"""Models that impute missing data. Each is fitted on a training split and evaluated on held-out rows."""
