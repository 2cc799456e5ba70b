"""DataFrame-to-DataFrame operators: staging, marts, reports, checks and histories."""
