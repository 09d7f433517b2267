"""Column expressions composed entirely of built-in Spark functions, which run in the JVM."""
