"""The pipeline's jobs, composed from the generic operators."""
