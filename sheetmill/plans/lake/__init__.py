"""Jobs that load and query the bronze and silver stores."""
