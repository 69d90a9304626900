"""Column-level building blocks: types, exact money arithmetic, calendars, validity tests."""
