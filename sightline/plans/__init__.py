"""The detection jobs, composed from the generic operators."""
