"""Feed readers, sinks, keyed update tables and run folders."""
