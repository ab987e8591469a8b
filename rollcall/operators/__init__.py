"""DataFrame transforms shared across jobs."""
