"""Reading CSV files and writing payroll tables."""
