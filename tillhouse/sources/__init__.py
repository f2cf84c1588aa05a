"""Data sources and storage: landing files, other source systems and the warehouse."""
