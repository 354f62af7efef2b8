"""DataFrame -> DataFrame operators: labels, runs, components, rasters, pooling, overlap."""
