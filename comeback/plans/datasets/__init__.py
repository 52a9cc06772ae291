"""Jobs that build and inspect labels and feature sets."""
