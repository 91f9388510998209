"""Reading and writing tables, metric files and exported features."""
