"""Jobs that report on visitors, products and the customer journey from first visit to purchase."""
