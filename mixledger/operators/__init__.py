"""Generic DataFrame operators, parameterized by column name and free of playlist-specific logic."""
