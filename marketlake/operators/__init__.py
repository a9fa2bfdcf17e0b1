"""DataFrame operators: day slicing, first-seen detection, integrity rules and key generation."""
