SELECT * FROM property_rates
