"""Jobs that train, compare and apply return-purchase models."""
