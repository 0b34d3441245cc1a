"""Forum activity analytics: activity reports, reply structure and sketch-based summaries."""
