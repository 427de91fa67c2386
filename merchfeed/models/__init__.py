"""Models that predict values planners have not yet entered."""
