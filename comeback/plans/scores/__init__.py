"""Jobs that evaluate, calibrate and apply scores from external services."""
