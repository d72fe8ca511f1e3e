"""Municipal resident data and programme spreadsheets."""
