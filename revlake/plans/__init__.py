"""Models, jobs and analytics composed from the operators."""
