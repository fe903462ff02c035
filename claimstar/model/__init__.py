"""The analytical model: star schema, calendar dimension and measures."""
