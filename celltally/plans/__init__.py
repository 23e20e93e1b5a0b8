"""Jobs called by the CLI. Each takes input and output paths, runs the operators and writes the results."""
