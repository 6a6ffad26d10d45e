"""DataFrame-to-DataFrame operators over statements of loans."""
