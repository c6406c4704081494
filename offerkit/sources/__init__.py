"""Reading listing tables, stored result pages and CSV exports; writing CSV."""
