"""DataFrame-to-DataFrame jobs.  Nothing here reads paths or collects rows to the driver."""
