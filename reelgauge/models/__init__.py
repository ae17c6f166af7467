"""Models that need multiple passes over the data to fit. Fitting triggers Spark jobs; scoring is lazy."""
