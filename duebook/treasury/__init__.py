"""Cash planning, payment application, payment timeliness and exchange differences."""
