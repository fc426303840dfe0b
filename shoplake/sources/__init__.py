"""Source schemas, readers, bronze landing and table publishing."""
