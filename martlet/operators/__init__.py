"""DataFrame-to-DataFrame building blocks of the reporting jobs."""
