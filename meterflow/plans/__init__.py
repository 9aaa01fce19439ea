"""Jobs that compose the operators and maintain the stored tables."""
