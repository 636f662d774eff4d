"""Models trained on valid exams. Each is fitted on Spark and applied as a column expression."""
