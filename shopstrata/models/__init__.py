"""Models trained on the star schema.

Predictive models train on data before a cutoff and return predictions for later rows alongside the
actual outcomes, so each run doubles as an out-of-time evaluation.
"""
