"""The meter job and the jobs that maintain its input and output tables."""
