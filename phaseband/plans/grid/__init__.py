"""Three-phase readings: fault detection, monitoring and the time-series store."""
