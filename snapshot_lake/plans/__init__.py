"""Layer writers and readers, the daily jobs and the named queries."""
