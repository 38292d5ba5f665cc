"""Column-expression helpers: parsing, tokenising and geometry, all JVM-side."""
