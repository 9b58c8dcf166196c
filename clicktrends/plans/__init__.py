"""The reports and jobs, as DataFrame plans over the project's tables."""
