"""Jobs that read the input tables as streams and incrementally update the output tables."""
