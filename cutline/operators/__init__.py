"""DataFrame transformations for sample preparation, scoring, training and evaluation."""
