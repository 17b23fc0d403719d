"""DataFrame building blocks: preparation, features, regression, chi-square, top-k, sketches."""
