"""Single-pass approximate aggregations using mergeable sketches."""
