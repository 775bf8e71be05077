"""DataFrame -> DataFrame building blocks for the case-record analyses."""
