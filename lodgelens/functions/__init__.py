"""Column expressions. All of them run in the JVM; none needs a Python worker."""
