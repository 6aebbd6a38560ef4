"""Sources: table loading and parsing of raw text lines into typed rows."""
