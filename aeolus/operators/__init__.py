"""DataFrame-to-DataFrame building blocks of the station jobs."""
