"""Read tables using their declared schemas, load literal rows, and write results."""
