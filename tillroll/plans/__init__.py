"""Business reports composed from the operators, one function per report."""
