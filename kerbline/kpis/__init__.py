"""The eight published KPI tables and their condensed and exploratory variants."""
