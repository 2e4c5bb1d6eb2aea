"""Report, audit and analytics jobs over the gaming source tables."""
