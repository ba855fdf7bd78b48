"""Inputs: the landed-data tables, reading a landing folder, and jobs over the file listing."""
