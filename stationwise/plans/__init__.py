"""Skew-resistant query patterns that stay distributed when a hot key holds many of the rows."""
