"""Reports on the agencies that publish the adverts."""
