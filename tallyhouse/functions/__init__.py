"""Column expressions composed of Spark built-in functions, so rows are processed in the JVM."""
