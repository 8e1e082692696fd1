"""DataFrame-to-DataFrame building blocks of the loan jobs."""
