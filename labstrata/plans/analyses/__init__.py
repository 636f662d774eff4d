"""Analytical queries over valid exams and patients."""
