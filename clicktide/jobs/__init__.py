"""End-to-end jobs, run by the CLI, that connect sources, operators and sinks."""
