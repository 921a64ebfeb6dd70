"""Column functions. They are composed of built-ins only, so they run in the JVM and work on streams."""
