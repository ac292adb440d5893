"""DataFrame -> DataFrame operators of the growth pipeline."""
