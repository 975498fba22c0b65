"""Column expressions for calendar features, humidity, missing values and labels."""
