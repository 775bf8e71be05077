"""Named jobs: read tables from a folder, compose operators, write text reports."""
