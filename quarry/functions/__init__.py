"""Column expressions used by the models: lax JSON coercions, payload
normalisation and calendar labels.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""
