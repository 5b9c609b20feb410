"""Column expressions. All use Spark's built-in functions rather than Python UDFs, so rows stay in the JVM."""
