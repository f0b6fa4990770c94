"""Market analytics: listing histories, town statistics and neighborhood matching."""
