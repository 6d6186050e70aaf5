"""The insurance warehouse: domain rules and the jobs built from them."""
