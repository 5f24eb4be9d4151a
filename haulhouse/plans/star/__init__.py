"""The star schema and its reports, in two variants.

The *booked* facts and reports reproduce the company's historically reported figures, including their known
undercounting and double counting. The *corrected* ones count everything exactly once.
"""
