"""DataFrame-to-DataFrame operators; only bounded statistics reach the driver."""
