"""Reading the input tables, the manifest, and the stores this library writes."""
