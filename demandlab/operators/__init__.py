"""DataFrame -> DataFrame operators; keys, window sizes and weeks are parameters."""
