"""Jobs that write tables. Each takes its inputs and an output directory."""
