"""Trip analyses: batch jobs and reports composed from the operators."""
