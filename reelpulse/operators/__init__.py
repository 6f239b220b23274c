"""DataFrame-to-DataFrame transforms with no side effects other than materialising intermediate results."""
