"""DataFrame-to-DataFrame operators; each returns a lazily planned DataFrame."""
