"""Web archives: WARC records in ZIP packages, indexed for range reads."""
