"""File I/O: readers, parsers and stores."""
