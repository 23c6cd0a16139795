"""Operators: DataFrame-to-DataFrame steps of the ticket-market jobs."""
