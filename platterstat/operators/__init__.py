"""DataFrame-to-DataFrame operators over flat readings and raw lines."""
