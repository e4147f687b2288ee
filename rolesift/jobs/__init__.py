"""Job entry points that read input paths and write results. Each is also exposed as a CLI command."""
