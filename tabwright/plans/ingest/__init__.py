"""Jobs that parse raw exports, reports and spreadsheets into typed tables."""
