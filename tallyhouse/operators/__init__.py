"""DataFrame transformations for profiling, cleaning, modelling and validation."""
