"""Column -> Column building blocks. Everything here stays inside Spark's JVM expressions."""
