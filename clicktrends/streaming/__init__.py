"""The clean-up job and its running reports over a file stream of landing objects."""
