"""DataFrame-to-DataFrame operators of the measurement jobs."""
