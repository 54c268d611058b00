"""DataFrame -> DataFrame building blocks of the value analytics."""
