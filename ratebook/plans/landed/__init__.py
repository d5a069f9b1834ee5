"""Jobs that process files from a landing directory."""
