"""DataFrame operators: row numbering, packing, resampling, model fitting, scoring and evaluation."""
