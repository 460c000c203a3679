"""Report plans over purchase DataFrames and the jobs that run them on stored tables."""
