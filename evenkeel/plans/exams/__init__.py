"""Exam data: registered candidates, their email addresses and their attempts."""
