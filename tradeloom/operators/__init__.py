"""DataFrame-to-DataFrame building blocks: skew-safe windows, layouts, quality checks, profiles."""
