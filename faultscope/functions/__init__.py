"""Column expressions that use only built-in Spark SQL, so evaluation stays in the JVM."""
