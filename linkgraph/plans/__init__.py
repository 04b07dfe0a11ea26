"""Jobs and queries composed from the operators, one function per query."""
