"""Jobs over a folder of input tables: read, run the operators, write, return."""
