"""Staff data: roster and payroll files, and employee records delivered in batches."""
