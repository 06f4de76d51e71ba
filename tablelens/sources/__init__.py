"""File source readers and tables that are written incrementally in batches."""
