"""Jobs that chain operators and publish their results to an output directory."""
