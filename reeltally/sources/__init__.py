"""Data I/O: schemas, CSV folders, versioned tables and shared scratch space."""
