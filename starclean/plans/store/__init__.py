"""Physical stores: build a location, product, date and sales star schema from POS logs."""
