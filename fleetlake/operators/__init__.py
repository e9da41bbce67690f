"""DataFrame transformations: filters, profiles, samples, de-duplication, grids,
boundaries, per-vehicle sequences and grid-cell algorithms."""
