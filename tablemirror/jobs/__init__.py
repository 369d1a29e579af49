"""Jobs that read a source and update the mirror."""
