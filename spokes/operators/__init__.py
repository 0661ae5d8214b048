"""Generic DataFrame operators: latest copy per key, guarded broadcast, atomic publishing, checks."""
