"""DataFrame operations that Spark lacks, and skew-tolerant alternatives to built-in ones."""
