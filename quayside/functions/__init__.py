"""Column-level functions: native Spark expressions, usable in batch and streaming plans."""
