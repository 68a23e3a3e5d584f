"""Named jobs.  Each takes a Spark session and the folder holding the input
tables and returns a DataFrame; a few also publish to a registry or run a
stream to completion first."""
