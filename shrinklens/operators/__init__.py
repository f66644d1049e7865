"""DataFrame -> DataFrame operators of the shrinkage report."""
