"""The beverage-sales mart: calendars, dimensions, facts, reports and checks built from drops."""
