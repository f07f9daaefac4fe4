"""I/O for input tables, HTML, snapshot directories, log files, stored tables and scratch space."""
