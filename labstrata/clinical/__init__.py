"""Analyses of valid exams and patients."""
