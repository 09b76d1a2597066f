"""Read, validate, profile and stage landing files."""
