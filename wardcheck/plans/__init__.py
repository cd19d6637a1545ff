"""The healthcare-visits warehouse built from the generic operators."""
