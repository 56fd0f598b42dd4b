"""Web shop: build a customer, product and sales star schema from an order export without ids."""
