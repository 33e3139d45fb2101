"""Column-level helpers: JSON documents as VARIANT, text clean-up, formats."""
