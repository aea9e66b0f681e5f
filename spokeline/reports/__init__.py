"""The six standard trip reports."""
