"""Whole jobs: read the tables or text files, run the operators, write results."""
