"""Sources and sinks. Sources fail if the path is missing, and sinks fail if it already exists."""
