"""Column expressions for cleaning individual values. All run inside the JVM, without UDFs."""
