"""DataFrame -> DataFrame building blocks of the audit."""
