"""Read inputs with declared schemas and write outputs atomically."""
