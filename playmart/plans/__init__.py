"""Load plans: the ordered steps that reset a warehouse and populate it from JSON deliveries."""
