"""Building the GL fact continuously as feed extracts land."""
